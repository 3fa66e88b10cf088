"""Learn quality scores from pairwise preferences with a Bradley-Terry model.

A document's *strength* is linear in its features, and the log-odds that one document is preferred to
another equal their difference in strength. Preferences only measure relative quality, so the decision
threshold is a quantile of the strengths across the corpus.

Each row is scored on its own text, so duplicate rows and ties fall on the same side of the threshold.
Without preferences all strengths are 0. Empty input produces empty output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    struct,
)

from loadlens.errors import InputError
from loadlens.llm.common.batches import lengths_to_offsets
from loadlens.llm.common.frames import bounded_sample
from loadlens.llm.common.learning import sigmoid
from loadlens.llm.quality_features import FEATURES

# Bin width and maximum absolute value of the strength histogram used to approximate quantiles.
BIN_WIDTH = 1 / 256
MAX_STRENGTH = 64

_MAX_NEWTON_STEPS = 100


def build_preference_pairs(
    labels_df: DataFrame, max_per_label: int = 5000, min_pairs_per_doc: int = 4
) -> DataFrame:
    """Build (``winner_id``, ``loser_id``) pairs from ``doc_id`` and ``quality``, preferring label 1 over 0.

    Samples up to ``max_per_label`` documents per label and pairs each with the opposite label at least
    ``min_pairs_per_doc`` times. Rows with nulls or other labels are dropped.
    """
    valid_df = _filter_valid_labels(labels_df)
    sampled_rows = sorted(
        bounded_sample(valid_df, max_per_label, "doc_id", stratum="quality").collect()
    )
    pos_ids, neg_ids = (
        np.array([doc_id for doc_id, label in sampled_rows if label == x], np.int64)
        for x in (1, 0)
    )
    n_pairs = (
        min_pairs_per_doc * max(len(pos_ids), len(neg_ids))
        if len(pos_ids) and len(neg_ids)
        else 0
    )
    loser_ids = np.random.default_rng(0).permutation(np.resize(neg_ids, n_pairs))
    pairs = pa.table({"winner_id": np.resize(pos_ids, n_pairs), "loser_id": loser_ids})
    return labels_df.sparkSession.createDataFrame(pairs)


def fit_ranker(
    features_df: DataFrame,
    preferences_df: DataFrame,
    max_pairs: int = 50_000,
    penalty: float = 1e-3,
) -> np.ndarray:
    """Fit one weight per feature on up to ``max_pairs`` (``winner_id``, ``loser_id``) pairs.

    ``features_df`` must contain ``doc_id`` and ``features``. Pairs that reference an unknown document are dropped.
    """
    id_cols = [col(name).cast("long") for name in ("winner_id", "loser_id")]
    sample_df = bounded_sample(
        preferences_df.select(*id_cols).dropna(), max_pairs, struct(*id_cols)
    )
    pairs = sorted(map(tuple, sample_df.collect()))
    doc_ids = pa.table({"doc_id": np.unique(np.array(pairs, np.int64))})
    matched_df = features_df.join(
        broadcast(features_df.sparkSession.createDataFrame(doc_ids)), "doc_id"
    )
    features = dict(matched_df.groupBy("doc_id").agg(F.min("features")).collect())
    differences = [
        np.subtract(features[a], features[b])
        for a, b in pairs
        if a in features and b in features
    ]
    return fit_bradley_terry(np.reshape(differences, (-1, len(FEATURES))), penalty)


def fit_bradley_terry(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Fit weights that minimise the mean logistic loss on winner-minus-loser feature differences.

    Uses Newton's method with a ridge penalty on RMS-scaled features.
    """
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    if not n_pairs:
        return weights
    # A lower bound on the scale prevents low-variance ratio features from getting huge weights.
    scale = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), 0.2)
    scaled = differences / scale
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = sigmoid(-scaled @ weights)
        gradient = penalty * weights - scaled.T @ error_prob / n_pairs
        hessian = (
            penalty * np.eye(n_features)
            + (scaled.T * (error_prob * (1 - error_prob))) @ scaled / n_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.linalg.norm(step))
        if np.abs(step).max() < 1e-8:
            return weights / scale
    raise ArithmeticError(f"The ranker did not settle in {_MAX_NEWTON_STEPS} steps")


def with_strength(features_df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``strength``, the weighted sum of ``features``."""
    terms = (
        col("features")[i].cast("double") * weight
        for i, weight in enumerate(weights.tolist())
    )
    return features_df.withColumn("strength", sum(terms))


def find_best_drop_fraction(ranked_df: DataFrame, labels_df: DataFrame) -> float:
    """Return the strength quantile that, used as a threshold, misclassifies the fewest ``quality`` labels.

    Ties resolve to the middle threshold. Returns 0 if no labels are negative, and 1 if all are.
    """
    labelled_df = ranked_df.select("doc_id", "strength").join(
        _filter_valid_labels(labels_df), "doc_id", "left"
    )
    quality = col("quality")
    thresholds, (cum_rows, cum_pos, cum_neg) = _cumulative_counts(
        labelled_df, lit(True), quality == 1, quality == 0
    )
    if not cum_neg[-1] or not cum_pos[-1]:
        return float(cum_neg[-1] > 0)
    errors = cum_pos + cum_neg[-1] - cum_neg
    best_indices = np.flatnonzero(errors == errors.min())
    middle_index = best_indices[
        np.abs(
            thresholds[best_indices] - thresholds[best_indices[[0, -1]]].mean()
        ).argmin()
    ]
    return float(cum_rows[middle_index] / cum_rows[-1])


def with_quality(ranked_df: DataFrame, drop_fraction: float) -> DataFrame:
    """Add ``score`` and ``predicted``, using the ``drop_fraction`` quantile of all strengths as the threshold.

    ``score`` is the probability of being preferred to a document at the threshold; ``predicted`` is 1 if score >= 0.5.
    """
    if not 0 <= drop_fraction <= 1:
        raise InputError(f"A share must lie between 0 and 1, not {drop_fraction}")
    thresholds, (cum_rows,) = _cumulative_counts(ranked_df, lit(True))
    threshold = float(
        thresholds[np.abs(cum_rows - drop_fraction * cum_rows[-1]).argmin()]
    )
    score = 1 / (1 + exp(threshold - _clipped_strength()))
    return ranked_df.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def _filter_valid_labels(labels_df: DataFrame) -> DataFrame:
    typed_df = labels_df.select(
        "doc_id", col("quality").try_cast("int").alias("quality")
    )
    return typed_df.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))


def _clipped_strength() -> Column:
    return greatest(lit(-MAX_STRENGTH), least(lit(MAX_STRENGTH), "strength"))


def _cumulative_counts(
    ranked_df: DataFrame, *conditions: Column
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return thresholds around and between non-empty bins and, per condition, the matching row count below each."""
    histogram_df = ranked_df.groupBy(floor(_clipped_strength() / BIN_WIDTH)).agg(
        *map(count_if, conditions)
    )
    bins, *counts = np.array(
        sorted(histogram_df.collect()) or [[0] * (1 + len(conditions))]
    ).T
    centres = (np.concatenate([bins[:1] - 2, bins, bins[-1:] + 2]) + 0.5) * BIN_WIDTH
    return (centres[:-1] + centres[1:]) / 2, [
        lengths_to_offsets(bin_counts) for bin_counts in counts
    ]
