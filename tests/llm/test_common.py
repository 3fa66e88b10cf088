"""Tests for the utilities shared by the text operators."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from loadlens.llm.common import chains
from loadlens.llm.common.batches import BATCH_BYTES, TokenizedTexts, map_batches
from loadlens.llm.common.components import connected_components
from loadlens.llm.common.frames import bounded_sample, with_rank
from loadlens.llm.common.spans import Span, exclude_overlapping
from tests.llm.corpus import words_of


@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\x85\xa0"), min_size=1))
def test_tokenization_splits_on_ascii_whitespace_only(texts):
    tokens = TokenizedTexts.of(pa.array(["cut off", *texts]).slice(1))
    words = tokens.vocabulary.take(tokens.codes).to_pylist()
    assert [
        words[a:b] for a, b in zip(tokens.offsets, tokens.offsets[1:], strict=False)
    ] == list(map(words_of, texts))


def test_exclude_overlapping_keeps_adjacent_spans():
    spans = [Span("x", start, start + 2) for start in range(12)]
    assert [
        span.start
        for span in exclude_overlapping(spans, [Span("y", 3, 9), Span("y", 4, 5)])
    ] == [0, 1, 9, 10, 11]


def test_viterbi_paths_and_crf_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(4, 3, 3))
    transitions = rng.normal(size=(3, 3))
    lengths = np.array([4, 1, 3])
    tags = rng.integers(3, size=(4, 3))

    def score_path(path, seq: int) -> float:
        return (
            emissions[range(len(path)), path, seq].sum()
            + transitions[path[:-1], path[1:]].sum()
        )

    all_paths = [
        [np.array(path) for path in product(range(3), repeat=length)]
        for length in lengths
    ]
    best_paths = chains.viterbi_backtrack(
        chains.viterbi_forward(emissions, transitions), transitions, lengths
    )
    for seq, paths in enumerate(all_paths):
        assert score_path(best_paths[: lengths[seq], seq], seq) == max(
            score_path(path, seq) for path in paths
        )

    def compute_loss() -> float:
        log_z = [
            np.logaddexp.reduce([score_path(path, seq) for path in paths])
            for seq, paths in enumerate(all_paths)
        ]
        return sum(log_z) - sum(
            score_path(tags[:length, seq], seq) for seq, length in enumerate(lengths)
        )

    base_loss = compute_loss()
    gradients = chains.loss_gradients(emissions, transitions, tags, lengths)
    for values, gradient in zip((emissions, transitions), gradients, strict=True):
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            values[index] -= 1e-6


def test_connected_components_on_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(path, path[1:], strict=False),
        *((99, leaf) for leaf in range(50, 99)),
        (70, 99),
        (200, 200),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint").coalesce(1)
    )
    assert sorted(components_df.collect()) == [(n, 0) for n in range(1, 40)] + [
        (n, 50) for n in range(51, 100)
    ]


def test_ranks_are_consecutive_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(500).selectExpr("nullif(id * 7 % 500, 499) AS value")
    ranked_df = with_rank(df, col("value").asc_nulls_last())
    assert dict(ranked_df.collect()) == {value: value for value in range(499)} | {
        None: 499
    }


def test_sample_is_bounded_per_stratum_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 4 THEN 'rare' WHEN id > 9 THEN 'common' END AS kind"
    )
    first, second = (
        sorted(bounded_sample(df.repartition(n), 20, "id", "kind").collect())
        for n in (1, 5)
    )
    assert (
        first == second
        and [kind for _, kind in first] == ["rare"] * 4 + ["common"] * 20
    )


def test_duplicates_count_once_towards_sample_size(spark):
    df = spark.range(60).selectExpr("greatest(id, 50) AS key")
    assert len(set(bounded_sample(df, 10, "key").collect())) == 10


def test_map_batches_limits_batch_bytes(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(1000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    assert (
        max(map_batches(texts_df, get_batch_sizes, "size bigint").collect()).size
        < 1.1 * BATCH_BYTES
    )
