"""Tests that text statistics match a Python reference and that rule order affects cost but not filter results."""

from collections import Counter

from pyspark.sql.functions import raise_error, repeat, sha2

from loadlens.llm import jobs
from loadlens.llm import quality_rules as rules
from loadlens.llm.quality_rules import RuleEstimate, Rule
from tests.llm.corpus import (
    by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    make_document_rows,
    words_of,
)

FAILING_TEXTS_BY_RULE = {
    "base": generate_text(49),
    "few_words_with_letters": generate_text(60).replace(" ", " ~~~ "),
    "upper_case": generate_text(60).upper(),
    "digits": generate_text(60).replace(" ", "123 "),
    "exclamations": generate_text(60).replace(" ", "!! "),
    "bullet_lines": "\n".join(f"• {generate_text(10, n)}" for n in range(8)),
    "ellipsis_lines": "\n".join(f"{generate_text(10, n)}..." for n in range(8)),
    "duplicate_lines": "\n".join(
        f"{generate_text(5, n)}\n{'x' * 30}" for n in range(12)
    ),
    "filler_text": generate_text(60) + " Lorem Ipsum",
    "word_length": generate_text(60).replace(" ", "abcdefghijk "),
    "symbols": generate_text(60).replace(" ", "# "),
}


def plain_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_corpus_report_matches_reference_counts_and_labels_without_python_udfs(
    spark, medium_dir, corpus, capsys
):
    report_df = jobs.rule_verdicts(spark, medium_dir)
    texts = by_id(corpus, "text")
    rows = report_df.collect()
    assert {row.doc_id: row[1:-1] for row in rows} == {
        doc_id: plain_counts(text) for doc_id, text in texts.items()
    }
    labels = by_id(spark.read.parquet(f"{medium_dir}/labels.parquet"), "quality")
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    report_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_base_check_boundary_conditions(spark):
    unique_words = [f"w{chr(0x4E00 + n)}" for n in range(100)]
    texts = ["a a a a", "a b c a b", "x\nx\n \n \nx\r\nx", " ".join(unique_words[:50])]
    texts += [
        " ".join(unique_words[:length] + unique_words[:25]) for length in (75, 74)
    ]
    actual = (
        rules.with_rule_results(documents(spark, make_document_rows(texts)), [])
        .select("text_stats.*", "base_failed")
        .collect()
    )
    assert actual == list(map(plain_counts, texts))
    assert [row.base_failed for row in actual[3:]] == [False, False, True]


def test_each_rule_rejects_its_failing_text_in_either_order(spark):
    docs = documents(
        spark, make_document_rows([*FAILING_TEXTS_BY_RULE.values(), generate_text(50)])
    )
    for ordered_rules in (rules.RULES, rules.RULES[::-1]):
        assert by_id(
            rules.with_rule_results(docs, ordered_rules), "rejected_by"
        ) == dict(enumerate([*FAILING_TEXTS_BY_RULE, None]))


def test_rules_short_circuit_after_first_rejection(spark):
    ordered_rules = [
        Rule("first", lambda text, _: text != ""),
        Rule("fails", lambda text, _: raise_error(text).isNull()),
    ]
    assert by_id(
        rules.with_rule_results(
            documents(spark, make_document_rows([generate_text(60)])), ordered_rules
        ),
        "rejected_by",
    ) == {0: "first"}


def test_rules_are_profiled_and_ordered_by_rejections_per_cost(spark):
    docs = documents(
        spark,
        make_document_rows(
            [generate_text(60, n) + "!" * (n % 4 == 0) for n in range(40)]
        ),
    )
    slow = Rule(
        "slow",
        lambda text, _: sha2(repeat(text, 5000), 512).rlike("[0-9]")
        & text.endswith("!"),
    )
    quick = Rule("quick", lambda text, _: text.endswith("!"))
    estimates = rules.estimate_rules(docs, [slow, quick])
    assert [estimate.selectivity for estimate in estimates] == [0.25, 0.25]
    assert rules.order_by_efficiency(estimates) == [quick, slow]
    assert rules.order_by_efficiency(
        [RuleEstimate(quick, 0.01, 1.0), RuleEstimate(slow, 0.5, 10.0)]
    ) == [slow, quick]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = (
        rules.apply_rules(odd_docs)
        .select("text_stats.*", "base_failed", "kept")
        .collect()
    )
    assert actual == [
        (*counts, not counts[-1])
        for counts in (plain_counts(row["text"]) for row in make_edge_case_rows())
    ]
    assert rules.apply_rules(no_docs).isEmpty()
