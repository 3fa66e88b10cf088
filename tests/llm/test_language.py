"""Tests for training the language identification model and predicting on unseen text."""

import zlib
from random import Random

import pyarrow as pa
import pytest

from loadlens.llm import jobs, language
from tests.llm.corpus import by_id, documents, make_edge_case_rows, make_document_rows


def generate_synthetic_language_text(language_id: int, words: int, seed: int) -> str:
    """Generate text in a synthetic language whose twelve syllables are determined by ``language_id``."""
    syllables = Random(language_id).sample(
        [a + b for a in "bdfgklmnprst" for b in "aeiou"], 12
    )
    rng = Random(seed)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(words))


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 1), (4, 4), (6, 16), (7, 10), (100, 18)]
)
def test_codewords_meet_minimum_hamming_distance(count, distance):
    codes = language.generate_codewords(count)
    assert (
        language.least_distance(codes) >= distance
        and codes.any(axis=0).all()
        and not codes.all(axis=0).any()
    )


def test_held_out_accuracy(spark, medium_dir, corpus):
    labels = by_id(corpus, "lang")
    rows = jobs.predicted_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] and not row.ambiguous
        for row in rows
        if row.held_out
    ]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct)


def test_multiclass_prediction_tolerates_binary_classifier_errors():
    model = language.train_language_model(
        [
            (f"l{n:02}", generate_synthetic_language_text(n, 60, seed))
            for n in range(12)
            for seed in range(5)
        ]
    )
    model.weights[:, :3] *= -1
    predictions, _, _ = language._predict(
        pa.array([generate_synthetic_language_text(n, 15, 99) for n in range(12)]),
        model,
        0.1,
    )
    assert tuple(predictions) == model.languages


def test_text_matching_two_languages_or_none_is_ambiguous(spark):
    shared_examples = [
        (name, generate_synthetic_language_text(0, 60, seed))
        for name in ("one", "twin")
        for seed in range(5)
    ]
    model = language.train_language_model(
        shared_examples
        + [
            ("other", generate_synthetic_language_text(1, 60, seed))
            for seed in range(5)
        ]
    )
    docs = documents(
        spark,
        make_document_rows(
            [
                generate_synthetic_language_text(1, 500, 99).upper(),
                generate_synthetic_language_text(0, 500, 99),
                "日本語",
            ]
        ),
    )
    assert by_id(language.with_language(docs, model), "ambiguous") == {
        0: False,
        1: True,
        2: True,
    }


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    result_df = language.with_language(odd_docs, language.fit_language_model(odd_docs))
    expected = [("und", 0.0, True)] * 4 + [("en", 1.0, False)] * (
        len(make_edge_case_rows()) - 4
    )
    assert result_df.select("lang_pred", "score", "ambiguous").collect() == expected
    empty_model = language.fit_language_model(no_docs)
    assert set(
        by_id(language.with_language(odd_docs, empty_model), "lang_pred").values()
    ) == {"und"}
    assert language.with_language(no_docs, empty_model).isEmpty()
