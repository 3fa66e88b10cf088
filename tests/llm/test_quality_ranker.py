"""Tests for fitting the Bradley-Terry quality ranker and thresholding its scores at a global quantile."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, floor, lit, when

from loadlens.llm import jobs
from loadlens.llm import quality_ranker as ranker
from loadlens.llm.common.learning import sigmoid
from loadlens.llm.quality_features import FEATURES, text_features, with_quality_features
from tests.llm.corpus import by_id, make_edge_case_rows


def test_features_of_empty_and_short_texts():
    empty_features, features = text_features(pa.array(["", "Buy NOW!! a a a | 42."]))
    word_counts = {
        name: round(7 * value)
        for name, value in zip(FEATURES[2:13], features[2:13], strict=True)
    }
    assert not empty_features.any()
    counts_above_one = {
        "short": 4,
        "without_letters": 2,
        "same_as_previous": 2,
        "seen_before": 2,
    }
    assert word_counts == dict.fromkeys(word_counts, 1) | counts_above_one


def test_weights_are_recovered_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(len(differences)) < sigmoid(differences @ true_weights)
    fitted_weights = ranker.fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), penalty=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, corpus, corpus_dir
):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    flipped_df = labels.withColumn(
        "quality", when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    )
    rows = sorted(jobs.quality_scores(spark, medium_dir).collect())
    assert rows == sorted(
        jobs.quality_scores(
            spark, corpus_dir(documents=corpus, labels=flipped_df)
        ).collect()
    )

    true_labels = by_id(labels, "quality")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


@pytest.mark.parametrize(("share", "kept"), [(0, 100), (0.3, 70), (0.33, 70), (1, 0)])
def test_threshold_uses_nearest_quantile_without_splitting_ties(spark, share, kept):
    ranked_df = spark.range(100).select(
        floor(col("id") / 10).cast("double").alias("strength")
    )
    assert ranker.with_quality(ranked_df, share).filter("predicted = 1").count() == kept


def test_handles_edge_cases(spark, odd_docs):
    label_values = (
        "(0, 0), (3, 0), (5, 1), (5, 1), (8, 1), (7, NULL), (NULL, 1), (99, 0)"
    )
    labels = spark.sql(f"VALUES {label_values} AS labels(doc_id, quality)")
    features_df = with_quality_features(odd_docs)
    ranked_df = ranker.with_strength(
        features_df,
        ranker.fit_ranker(features_df, ranker.build_preference_pairs(labels)),
    )
    rows = (
        ranker.with_quality(
            ranked_df, ranker.find_best_drop_fraction(ranked_df, labels)
        )
        .select("doc_id", "predicted")
        .collect()
    )
    assert len(rows) == len(make_edge_case_rows())
    assert [dict(rows)[doc_id] for doc_id in (0, 1, 2, 3, 5, 6, 8)] == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_handles_empty_input(spark, no_docs, corpus_dir):
    labels = no_docs.select("doc_id", lit(1).alias("quality"))
    assert jobs.quality_scores(
        spark, corpus_dir(documents=no_docs, labels=labels)
    ).isEmpty()
