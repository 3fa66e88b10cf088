"""Tests for PII detection with regex patterns and the sequence tagger. All PII in this file is synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadlens.llm import jobs
from loadlens.llm.common.spans import Span
from loadlens.llm.pii import scan
from loadlens.llm.pii.examples import (
    sample_annotated_examples,
    generate_synthetic_examples,
)
from loadlens.llm.pii.network import Network
from loadlens.llm.pii.patterns import pattern_spans
from loadlens.llm.pii.tagger import OVERLAP, WINDOW, Example, train_tagger
from tests.llm.corpus import (
    by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    make_document_rows,
)

CARD_NUMBER = "4111111111111111"


@pytest.fixture(scope="module")
def tagger(corpus):
    return scan.fit_tagger(corpus)


def reference_matches(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@given(
    st.lists(
        st.sampled_from(
            [*"a_@.-+ (1é", "a@b.c", "1.2.", "0255", "256", "+49 30 12", CARD_NUMBER]
        ),
        max_size=20,
    )
)
def test_linear_time_patterns_match_reference_regexes(parts):
    assert pattern_spans("".join(parts)) == reference_matches("".join(parts))


def test_patterns_avoid_quadratic_time_on_repeated_characters():
    assert pattern_spans("a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1") == []


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(weights.astype(float) * 1.5 for weights in Network.random(5, 3, rng))
    )
    symbols = rng.integers(5, size=(7, 2))
    tags = rng.integers(3, size=(7, 2))

    def compute_loss() -> float:
        emissions = network.emissions(symbols)
        log_alpha = emissions[0]
        for scores in emissions[1:]:
            log_alpha = scores + np.logaddexp.reduce(
                log_alpha[:, None] + network.transitions[:, :, None]
            )
        gold_score = (
            np.take_along_axis(emissions, tags[:, None], 1).sum()
            + network.transitions[tags[:-1], tags[1:]].sum()
        )
        return np.logaddexp.reduce(log_alpha).sum() - gold_score

    base_loss = compute_loss()
    for weights, gradient in zip(
        network, network.gradients(symbols, tags), strict=True
    ):
        direction = rng.normal(size=weights.shape)
        weights += 1e-8 * direction
        assert (compute_loss() - base_loss) / 1e-8 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )
        weights -= 1e-8 * direction


def test_held_out_exact_span_precision_and_recall(tagger):
    examples = generate_synthetic_examples(
        [generate_text(50, seed) for seed in range(50)], seed=9
    )[:500]
    predicted = tagger.tag([example.text for example in examples])
    num_correct = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predicted, examples, strict=True)
    )
    assert num_correct > 0.9 * sum(map(len, predicted)) and num_correct > 0.9 * sum(
        len(example.spans) for example in examples
    )


def test_span_is_detected_once_across_window_boundaries(tagger):
    phone = "(202) 555-0143"
    starts = range(WINDOW - OVERLAP - 20, WINDOW + 5)
    texts = [
        f"{generate_text(200)[: start - 1]} {phone} {generate_text(100)}"
        for start in starts
    ]
    actual = [
        tagger_spans for _, _, tagger_spans in scan._scan(pa.array(texts), tagger)
    ]
    assert actual == [[Span("phone", start, start + len(phone))] for start in starts]


def test_tagger_learns_new_variable_length_entity_from_annotations(spark):
    rows = [
        (f"{generate_text(n % 9, n)} {'Q' * (5 + n)} {generate_text(20, n)}", n)
        for n in range(100)
    ]
    invalid_spans = [(None, 0, 1), ("code", 5, 999)]
    annotated_rows = [
        (text, [("code", text.index("Q"), text.index("Q") + 5 + n), *invalid_spans])
        for text, n in rows
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    examples = sample_annotated_examples(
        spark.createDataFrame([*annotated_rows, (None, None)], schema).coalesce(1)
    )
    assert (
        Example("", []) in examples
        and max(len(example.spans) for example in examples) == 1
    )
    assert train_tagger(examples, steps=80).tag([f"the {'Q' * 3 * WINDOW} of"]) == [
        [Span("code", 4, 4 + 3 * WINDOW)]
    ]


def test_redacts_alternate_formats_and_preserves_non_pii_numbers(spark, tagger):
    redactions = {
        f"𝒳 mail jo.12@mail.example.com from 10.0.0.1 with {CARD_NUMBER} now": "𝒳 mail [EMAIL] from [IP] with [CARD] now",
        "call 202-555-0143 or jo [at] example [dot] org today": "call [PHONE] or [EMAIL] today",
        f"use +1 (202) 555-0143 {CARD_NUMBER} now": "use [PHONE] [CARD] now",
        "write to 10.0.0.1@example.com now": "write to [EMAIL] now",
    }
    clean_text = (
        "version 2.0.1 of 2021-03-14 costs $1,299.00 and sold 1,204,310 times in 1998"
    )
    actual = by_id(
        scan.redact(
            documents(spark, make_document_rows([*redactions, clean_text])), tagger
        ),
        "text",
    )
    assert actual == dict(enumerate([*redactions.values(), clean_text]))


def test_corpus_redaction_removes_pii_and_preserves_clean_text(corpus, tagger):
    before = by_id(corpus, "text")
    after = by_id(scan.redact(corpus, tagger), "text")
    assert not any(map(pattern_spans, after.values()))
    assert all(
        after[doc_id] == text
        for doc_id, text in before.items()
        if not pattern_spans(text) and "+" not in text
    )


def test_report_counts_and_hashes_pattern_spans(spark, corpus_dir, monkeypatch, tagger):
    monkeypatch.setattr(scan, "fit_tagger", lambda _: tagger)
    docs = documents(
        spark,
        make_document_rows(["𝒳 +1 202 555 0143 or 202-555-0144 or a@b.cd now", None]),
    )
    serialized_spans = "email:37:43,phone:2:17"
    assert sorted(
        jobs.personal_data_spans(spark, corpus_dir(documents=docs)).collect()
    ) == [
        (
            0,
            1,
            0,
            0,
            1,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans + ",phone:21:33",
        ),
        (1, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, tagger):
    rows = scan.with_personal_data(odd_docs, tagger).collect()
    assert [(row.personal_data, row["a.b`c"]) for row in rows] == [([], "extra")] * len(
        make_edge_case_rows()
    )
    assert by_id(scan.redact(odd_docs, tagger), "text") == {
        row.get("doc_id"): row["text"] or "" for row in make_edge_case_rows()
    }
    assert scan.with_personal_data(no_docs, tagger).isEmpty()
