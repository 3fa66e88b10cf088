"""Tests for pattern-based and entropy-based secret detection. All credentials here are fake."""

import hashlib
import re
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadlens.llm import jobs
from loadlens.llm.secrets import guesses, scan
from loadlens.llm.secrets.guesses import EntropyEstimator, GuessMatch
from tests.llm.corpus import documents, make_edge_case_rows, make_document_rows

GUESSER = EntropyEstimator(["summer", "horse"])
STRONG_PASSWORD = "x7$Kp2!vQz"
FRAGMENTS = [
    "Token",
    "to\N{KELVIN SIGN}en",
    "API_KEY",
    *"=: \"'é",
    "AKIA",
    "A1B2C3",
    "0123abcd" * 2,
]


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("Summer2019!", ["word", "date", "brute_force"]),
        ("19/04/1987", ["date"]),
        ("1qaz2wsx", ["walk", "walk"]),
        ("klmnopq", ["walk"]),
        ("horsehorsehorse", ["repeat"]),
        (STRONG_PASSWORD, ["brute_force"]),
        ("", []),
    ],
)
def test_lowest_entropy_segmentation_has_expected_patterns(value, patterns):
    assert [match.pattern for match in GUESSER.cheapest(value)] == patterns


@given(
    st.lists(
        st.sampled_from(
            ["horse", "H0rse", "1999", "0102", "asd", "aa", "x", "7", "!", "İ"]
        ),
        max_size=6,
    )
)
def test_entropy_is_minimum_over_all_segmentations(fragments):
    value = "".join(fragments)
    bits_per_char = guesses._character_bits(value)
    matches = [
        *GUESSER.patterns(value),
        *(
            GuessMatch("brute_force", n, n + 1, bits_per_char)
            for n in range(len(value))
        ),
    ]

    @cache
    def get_suffix_costs(start: int) -> set[float]:
        return {
            match.bits + cost
            for match in matches
            if match.start == start
            for cost in get_suffix_costs(match.end)
        } or {0.0}

    assert GUESSER.bits(value) == pytest.approx(min(get_suffix_costs(0)))


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14))
def test_pattern_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    expected = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 8
    ]
    expected += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    expected += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    ((findings,),) = scan._detect_spans(pa.array([text]), (), 24.0)
    assert [finding[:3] for finding in findings if finding[3]] == sorted(
        expected, key=lambda span: span[1]
    )


@pytest.mark.parametrize(
    "context",
    [
        "pwd: {},",
        "DB_PASSPHRASE => '{}'",
        "my password is {}.",
        "db://me:{}@host",
        "run --token {} now",
    ],
)
def test_flags_only_high_entropy_values_in_credential_context(context):
    def extract_secrets(value: str) -> list[str]:
        text = context.format(value)
        return [
            text[start:end]
            for _, start, end, *_ in scan.find_secrets(text, GUESSER, 24.0)
        ]

    assert extract_secrets(STRONG_PASSWORD) == [STRONG_PASSWORD]
    assert (
        extract_secrets("Summer1")
        == extract_secrets("xxxxxxxxxxxx")
        == extract_secrets("${DB_X7Q}")
        == extract_secrets("YOUR_API_KEY_HERE")
        == []
    )
    assert (
        scan.find_secrets(
            f"{STRONG_PASSWORD} and the secret is patience", GUESSER, 24.0
        )
        == []
    )


def test_long_values_are_scored_without_truncation():
    value = hashlib.shake_128().hexdigest(25_000)
    assert 3.5 * len(value) < GUESSER.bits(value) < 5.2 * len(value)
    assert GUESSER.bits("a" * 500_000) < 25


def test_report_uses_corpus_vocabulary(spark, corpus_dir):
    texts = [
        f"𝒳 token = \"{'0f' * 16}\" pwd: {STRONG_PASSWORD} AKIA{'Q7' * 8}",
        "pwd: zwetschge",
        "Zwetschge, Zwetschge!",
    ]
    report_df = jobs.secret_spans(
        spark, corpus_dir(documents=documents(spark, make_document_rows(texts)))
    )
    first, second, _ = sorted(report_df.drop("max_guess_bits").collect())
    digest = hashlib.sha256(b"assign:2:43,hex:11:43,access:61:81").hexdigest()
    assert first == (
        0,
        1,
        1,
        1,
        digest,
        "assign:2:43,hex:11:43,credential:50:60,access:61:81",
    )
    assert second == (1, 0, 0, 0, hashlib.sha256().hexdigest(), "")


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    words = scan.find_common_words(odd_docs, count=2)
    assert sorted(words) == ["and", "the"]
    assert [row.secrets for row in scan.with_secrets(odd_docs, words).collect()] == [
        []
    ] * len(make_edge_case_rows())
    assert scan.with_secrets(no_docs, scan.find_common_words(no_docs)).isEmpty()
