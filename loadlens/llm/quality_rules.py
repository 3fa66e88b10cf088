"""Heuristic quality rules, evaluated as a short-circuit cascade of native column expressions.

Evaluation stops at the first rule that rejects a document. For independent rules, ordering by
rejection rate per unit cost minimises the expected cost, so both are estimated on a sample first.
The order affects the cost and which rule is reported, but never whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    posexplode,
    reflect,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loadlens.llm.common.expressions import (
    WORD,
    count_characters,
    count_matches,
    let,
    text_or_empty,
    words,
)
from loadlens.llm.common.frames import bounded_sample

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A named quality check. The ``rejects`` predicate takes a non-null text and its `text_stats`."""

    name: str
    rejects: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and cost in nanoseconds per document, measured on a sample."""

    rule: Rule
    selectivity: float
    cost: float


def _lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def _exceeds_line_fraction(text: Column, pattern: str, fraction: float) -> Column:
    def exceeds(lines: Column) -> Column:
        return size(
            F.filter(lines, lambda line: line.rlike(pattern))
        ) > fraction * size(lines)

    return let(_lines(text), exceeds)


def _has_mostly_duplicate_lines(text: Column, stats: Column) -> Column:
    def is_mostly_duplicated(lines: Column) -> Column:
        distinct_chars, total_chars = (
            length(array_join(x, "")) for x in (array_distinct(lines), lines)
        )
        return distinct_chars < 0.5 * total_chars

    return (stats.n_dup_lines > 0) & let(_lines(text), is_mostly_duplicated)


def _has_abnormal_word_length(_: Column, stats: Column) -> Column:
    return ~stats.word_chars.between(2 * stats.n_words, 12 * stats.n_words)


def _has_few_alphabetic_words(text: Column, stats: Column) -> Column:
    return count_matches(text, r"\p{L}[^\x20\x09-\x0D]*") < 0.7 * stats.n_words


# Based on the filters of Rae et al. (2021) and Raffel et al. (2020), relaxed to suit more languages.
RULES = (
    Rule("few_words_with_letters", _has_few_alphabetic_words),
    Rule(
        "upper_case",
        lambda text, stats: count_characters(text, r"\p{Lu}") > 0.5 * stats.word_chars,
    ),
    Rule(
        "digits",
        lambda text, stats: count_characters(text, "[0-9]") > 0.3 * stats.word_chars,
    ),
    Rule(
        "exclamations",
        lambda text, stats: count_matches(text, "!+") > 0.25 * stats.n_words,
    ),
    Rule(
        "bullet_lines",
        lambda text, _: _exceeds_line_fraction(text, r"^\s*[•‣▪*-]\s", 0.9),
    ),
    Rule(
        "ellipsis_lines",
        lambda text, _: _exceeds_line_fraction(text, r"(\.\.\.|…)\s*$", 0.3),
    ),
    Rule("duplicate_lines", _has_mostly_duplicate_lines),
    Rule("filler_text", lambda text, _: text.rlike("(?i)lorem ipsum")),
    Rule("word_length", _has_abnormal_word_length),
    Rule("symbols", lambda _, stats: stats.n_symbols > 0.1 * stats.n_words),
)


def text_stats(text: Column) -> Column:
    """Return a struct of counts over the full text, which must not be null.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by any trigram that occurs more than once.
    """

    def build_stats(tokens: Column) -> Column:
        duplicate_count = let(
            _lines(text), lambda lines: size(lines) - size(array_distinct(lines))
        )
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": count_characters(text, "[#*$%&|<>]"),
            "n_dup_lines": duplicate_count,
            "n_repeat_words": _repeated_words(tokens),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(words(text), build_stats)


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 500
) -> list[RuleEstimate]:
    """Sample ``sample_size`` documents and profile each rule on those that pass the base check."""
    sample_df = bounded_sample(
        docs.select(text_or_empty().alias("text")), sample_size, "text"
    )
    text, stats = col("text"), col("stats")
    nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rule(rule: Rule) -> Column:
        # Rebind the text so Spark cannot share subexpressions between rules outside the timed section.
        return let(
            text,
            lambda bound_text: array(
                nano_time, rule.rejects(bound_text, stats).cast("long"), nano_time
            ),
        )

    trials_df = sample_df.withColumn("stats", text_stats(text)).select(
        posexplode(
            when(~_fails_base_check(stats), array(*map(time_rule, rules)))
        ).alias("rule", "trial")
    )
    start_ns, rejected, end_ns = (col("trial")[i] for i in range(3))
    rows = (
        trials_df.groupBy("rule").agg(avg(rejected), avg(end_ns - start_ns)).collect()
    )
    metrics = {
        index: (selectivity or 0.0, max(cost, 1.0)) for index, selectivity, cost in rows
    }
    return [
        RuleEstimate(rule, *metrics.get(index, (0.0, 1.0)))
        for index, rule in enumerate(rules)
    ]


def order_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit cost, breaking ties by ascending cost."""
    sorted_estimates = sorted(
        estimates, key=lambda x: (-x.selectivity / x.cost, x.cost)
    )
    return [estimate.rule for estimate in sorted_estimates]


def with_rule_results(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``text_stats``, ``base_failed``, ``rejected_by`` and ``kept``, evaluating rules in order.

    The base check rejects texts with fewer than `MIN_WORDS` words (including null and empty texts)
    or more than `MAX_REPEATED_PERCENT` repeated words. These skip the rules and have ``rejected_by``
    set to "base". A null rule result counts as a pass. Each row is evaluated independently on its
    full text, so duplicate rows get identical results and empty input produces empty output.
    """
    text, stats = text_or_empty(), col("text_stats")
    cascade = when(col("base_failed"), "base")
    for rule in rules:
        cascade = cascade.when(rule.rejects(text, stats), rule.name)
    return (
        docs.withColumn("text_stats", text_stats(text))
        .withColumn("base_failed", _fails_base_check(stats))
        .withColumn("rejected_by", cascade)
        .withColumn("kept", col("rejected_by").isNull())
    )


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 500
) -> DataFrame:
    """Profile the rules on ``docs``, sort them with `order_by_efficiency` and run `with_rule_results`."""
    ordered_rules = (
        order_by_efficiency(estimate_rules(docs, rules, sample_size)) if rules else []
    )
    return with_rule_results(docs, ordered_rules)


def _fails_base_check(stats: Column) -> Column:
    too_repetitive = 100 * stats.n_repeat_words > MAX_REPEATED_PERCENT * stats.n_words
    return (stats.n_words < MIN_WORDS) | too_repetitive


def _repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Trigrams are first sorted by a packed key, with the hash in the high 32 bits and the start index
    in the low 32 bits. Only those with equal hashes are compared as text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(3)]

    def encode_key(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    keys = transform(F.slice(tokens, 3, size(tokens)), encode_key)
    candidates = _filter_duplicates_by_key(keys, lambda key: shiftright(key, 32))
    duplicates = _filter_duplicates_by_key(
        transform(candidates, decode_key), lambda trigram: trigram.text
    )
    positions = transform(
        duplicates,
        lambda trigram: array(trigram.start, trigram.start + 1, trigram.start + 2),
    )
    return size(array_distinct(flatten(positions)))


def _filter_duplicates_by_key(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return elements whose key occurs more than once. ``key_fn`` must return the leading sort key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key_fn(x).isin(
                *(key_fn(get(sorted_values, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(values), keep_adjacent_duplicates)
