"""Tests that source mixing fills each target with full epochs, then with documents in sampling key order."""

from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import col, lit, when

from loadlens.errors import InputError
from loadlens.llm import jobs, mixing
from loadlens.llm.mixing import MixConfig
from tests.llm.corpus import by_id, documents, make_edge_case_rows, generate_text
from tests.tasks import collect_task_metrics


def reference_mixing_targets(sizes: dict, weights: dict) -> dict:
    """Compute per-source targets by iteratively redistributing any excess over the three-epoch cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_targets_and_sampled_documents_match_reference(spark, corpus_dir):
    counts = {
        "B": 2,
        "a": 600,
        "b": 90,
        "empty": 1,
        "z": 40,
        "～": 200,
        "𝒳": 150,
        None: 300,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        {
            "doc_id": n,
            "source": source,
            "text": generate_text((source != "empty") * (1 + n % 23), n),
        }
        for n, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    actual = jobs.source_mix(spark, corpus_dir(documents=docs)).collect()
    keys = by_id(docs.select("doc_id", mixing._key(MixConfig(), None)), "key")
    sizes = {
        source: sum(len(row["text"].split()) for row in rows if row["source"] == source)
        for source in counts
    }
    targets = reference_mixing_targets(
        sizes, dict(zip(counts, (5, 2, 1) * 3, strict=False))
    )
    assert (
        len(actual) == len(rows)
        and targets["B"] == 3 * sizes["B"]
        and targets["z"] == 3 * sizes["z"]
    )
    for source, target in targets.items():
        epochs, budget = divmod(round(target), sizes[source] or 1)
        for row in sorted(
            (row for row in actual if row.source == source),
            key=lambda row: keys[row.doc_id],
        ):
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.size * (epochs + (2 * budget >= row.size))
            budget -= row.size


def test_mix_is_weighted_by_quality_and_matches_allocation(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "'one' AS text", "'web' AS source"
    )
    config = MixConfig({"web": 1}, share=0.1)
    quality = when(col("doc_id") % 2 == 0, 0.9).otherwise(0.1)
    sampled_ids = sorted(
        row.doc_id for row in mixing.mix(docs.repartition(3), config, quality).collect()
    )
    assert sampled_ids == sorted(
        by_id(mixing.allot(docs, config, quality).filter("copies = 1"), "taken")
    )
    assert (
        len(sampled_ids) == 400
        and 335 < sum(doc_id % 2 == 0 for doc_id in sampled_ids) < 380
    )


@pytest.mark.parametrize("operator", [mixing.allot, mixing.mix])
def test_hot_key_and_high_source_cardinality_do_not_cause_shuffle_skew(
    spark, configure, tmp_path, operator
):
    num_docs = 30_000
    docs = spark.range(num_docs, numPartitions=8).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + id % 7) AS text",
        "if(id % 3 = 0, 'hot', concat('site', id)) AS source",
        "map('crawl', id) AS tags",
    )
    expected = sorted(operator(docs).collect(), key=lambda row: row.doc_id)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    job = cache(lambda: operator(docs))
    tasks = collect_task_metrics(spark, tmp_path, job)
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < num_docs / 6
    )
    assert sorted(job().collect(), key=lambda row: row.doc_id) == expected


def test_handles_edge_cases_with_per_source_weights(odd_docs):
    mixed_df = mixing.mix(
        odd_docs,
        MixConfig({None: 1, "web": 1}, share=9.0, max_epochs=2),
        lit(float("nan")),
    )
    assert mixed_df.columns == odd_docs.columns
    expected = Counter(
        2
        * [
            row["doc_id"]
            for row in make_edge_case_rows()[3:]
            if row.get("source") != "news"
        ]
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_handles_empty_input_and_rejects_empty_weights(no_docs):
    assert mixing.allot(no_docs).isEmpty()
    with pytest.raises(InputError):
        MixConfig(weights=())
