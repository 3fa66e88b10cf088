"""Tests that the Jaccard similarity join finds the same connected components as an all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from loadlens.errors import InputError
from loadlens.llm import jobs, jobs_sql
from loadlens.llm.common import frames
from loadlens.llm.common.linking import JaccardThreshold
from loadlens.llm.jaccard import join, private
from loadlens.llm.jaccard.groups import Group
from tests.compare import assert_same_rows, open_tables
from tests.llm.corpus import (
    brute_force_components,
    documents,
    mutate_text,
    generate_near_duplicates,
    generate_text,
    make_document_rows,
    words_of,
)
from tests.tasks import collect_task_metrics


def shingles(text: str | None, width: int) -> set:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def test_matches_brute_force_near_threshold_with_small_buckets_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(join, "BUCKET_MEMBERS", 4)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    boundary_texts = [
        "a b c d e f g h i j k l",
        "A B C D E F G H I J K",
        "m n o p q r s t u v w",
        "m n o p q r s t u v",
    ]
    texts = [
        *generate_near_duplicates(),
        *boundary_texts,
        "x y",
        "X\ty",
        "x",
        "É",
        "é",
        "",
        "",
        None,
    ]
    shingle_sets = {n: shingles(text, 3) for n, text in enumerate(texts)}
    components = brute_force_components(
        shingle_sets, lambda overlap, union: 100 * overlap >= 90 * union
    )
    result_df = join.find_similar_components(
        documents(spark, make_document_rows(texts)),
        width=3,
        similarity=0.9,
        count_links=True,
    )
    pairs = combinations(shingle_sets.items(), 2)
    degrees = Counter(
        node
        for (n, a), (m, b) in pairs
        if a & b and 10 * len(a & b) >= 9 * len(a | b)
        for node in (n, m)
    )
    assert sorted(result_df.collect()) == [
        (n, len(shingle_sets[n]), components[n], degrees[n]) for n in shingle_sets
    ]


def test_corpus_components_match_sql_reference(spark, medium_dir):
    with open_tables(medium_dir) as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs_sql.SHINGLE_COMPONENTS).to_arrow_table()
    assert_same_rows(jobs.shingle_components(spark, medium_dir), expected)


def test_counts_private_tokens_across_multiple_shuffles(spark, monkeypatch):
    monkeypatch.setattr(private, "FAN_OUT", 3)
    texts = {
        (-1) ** n * n * 2**55: text
        for n, text in enumerate(generate_near_duplicates()[:60])
    }
    docs = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    )
    doc_freq = Counter(
        shingle for text in texts.values() for shingle in shingles(text, 3)
    )
    expected = {
        doc_id: sum(doc_freq[shingle] == 1 for shingle in shingles(text, 3))
        for doc_id, text in texts.items()
    }
    counts_df = private.count_private_tokens(
        docs.select("doc_id", "text"), 3, total_tokens=10 * private.CELL_TOKENS
    )
    assert dict(counts_df.collect()) == {
        doc_id: count for doc_id, count in expected.items() if count
    }


def test_group_search_matches_individual_members_not_their_union():
    group = Group.of({1: np.arange(0, 10), 2: np.arange(5, 15)})
    assert group.search(np.arange(3, 13), JaccardThreshold.of(0.8)).tolist() == []
    assert group.search(np.arange(7, 15), JaccardThreshold.of(0.8)).tolist() == [1]
    assert group.search(np.arange(12, 40), JaccardThreshold.of(0.8)).tolist() == []


def test_deduplicates_edge_case_rows(odd_docs):
    deduplicated_df = join.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 1, 2, 3, 4, 5, 7, 8, None]
    )


def test_uses_longest_text_for_duplicate_ids(spark):
    long_text = generate_text(200, 1)
    short_text = generate_text(150, 2)
    records = [
        (1, short_text),
        (1, long_text),
        (1, None),
        (2, mutate_text(long_text, 1, 0)),
        (3, short_text),
        (4, ""),
        (4, None),
    ]
    docs = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in records]
    )
    expected = [(1, 196, 1)] * 3 + [(2, 196, 1), (3, 146, 3)] + [(4, 0, 4)] * 2
    assert sorted(join.find_similar_components(docs).collect()) == expected
    deduplicated = join.drop_near_duplicates(docs).collect()
    assert sorted((row.doc_id, row.text or "") for row in deduplicated) == [
        (1, long_text),
        (3, short_text),
        (4, ""),
    ]


def test_duplicate_rows_do_not_cause_shuffle_skew(spark, tmp_path):
    duplicates_df = spark.range(3000, numPartitions=4).selectExpr(
        "0L AS doc_id", f"'{generate_text(50)}' AS text"
    )
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: join.find_similar_components(duplicates_df)
    )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 100
    )


def test_handles_empty_input_and_rejects_zero_threshold(no_docs):
    assert join.find_similar_components(no_docs).isEmpty()
    with pytest.raises(InputError):
        join.find_similar_components(no_docs, similarity=0)
