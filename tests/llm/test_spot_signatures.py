"""Test spot signatures, Jaccard similarity and near-duplicate matching against a reference implementation."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadlens.llm import spot_signatures as spots
from tests.llm.corpus import (
    brute_force_components,
    by_id,
    documents,
    mutate_text,
    generate_near_duplicates,
    make_edge_case_rows,
    generate_text,
    make_document_rows,
)


def reference_signatures(
    text: str | None, chain_length: int = 2, distance: int = 1
) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    signatures = set()
    words_since_anchor = spots.MAX_GAP
    content_words = [word for word in words if word not in spots.ANCHORS]
    offset = 0
    for word in words:
        is_anchor = word in spots.ANCHORS
        words_since_anchor, offset = (
            (0, offset) if is_anchor else (words_since_anchor + 1, offset + 1)
        )
        if is_anchor or words_since_anchor > spots.MAX_GAP:
            signatures.add(
                (
                    word,
                    *content_words[
                        offset
                        + distance
                        - 1 : offset
                        + chain_length * distance : distance
                    ],
                )
            )
    return signatures


@pytest.mark.parametrize("shape", [(2, 1), (3, 2)])
def test_signature_jaccard_similarity_matches_reference(spark, shape):
    menu = " ".join(f"item{n}" for n in range(40))
    text = generate_text(200)
    pairs = [
        (text, mutate_text(text, 20, 1)),
        (f"{menu} the {menu}", f"The {menu}, of"),
        (text, generate_text(40)),
    ]
    signature_cols = (
        spots.spot_signatures(col(name), spots.ANCHORS, *shape).alias(name)
        for name in "ab"
    )
    signatures_df = (
        spark.createDataFrame(pairs, ["a", "b"]).coalesce(1).select(*signature_cols)
    )
    similarity_df = signatures_df.select(
        F.size("a"),
        spots.jaccard_similarity(signatures_df.a, signatures_df.b),
        spots.jaccard_similarity(signatures_df.a, signatures_df.b, 0.7),
    )
    signature_sets = [
        [reference_signatures(text, *shape) for text in pair] for pair in pairs
    ]
    rows = similarity_df.collect()
    assert [row[:2] for row in rows] == [
        (len(a), len(a & b) / len(a | b)) for a, b in signature_sets
    ]
    assert rows[0][2] == rows[0][1] and rows[2][2] == 0 < rows[2][1]


def test_near_duplicate_components_match_brute_force(spark):
    edge_case_rows = [
        row | {"doc_id": row["doc_id"] - 100} if "doc_id" in row else row
        for row in make_edge_case_rows()
    ]
    rows = make_document_rows(generate_near_duplicates()) + edge_case_rows
    signature_sets = {
        row["doc_id"]: reference_signatures(row["text"])
        for row in rows
        if "doc_id" in row
    }
    components_df = spots.find_near_duplicate_components(
        spots.with_signatures(documents(spark, rows))
    )
    assert components_df.count() == len(rows)
    expected = brute_force_components(
        signature_sets, lambda overlap, union: 5 * overlap >= 4 * union
    )
    assert by_id(components_df, "component_id") == expected | {None: None}


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    signatures_df = spots.with_signatures(odd_docs)
    signatures_col = signatures_df.signatures
    rows = signatures_df.select(
        F.size(signatures_col),
        spots.to_fingerprint(signatures_col),
        spots.jaccard_similarity(signatures_col, signatures_col),
    ).collect()
    assert [(size, similarity) for size, _, similarity in rows] == [
        (len(reference_signatures(row["text"])), 1) for row in make_edge_case_rows()
    ]
    assert rows[0][1] == "" and rows[5][1] == rows[6][1] != rows[8][1]
    assert spots.find_near_duplicate_components(
        spots.with_signatures(no_docs)
    ).isEmpty()
