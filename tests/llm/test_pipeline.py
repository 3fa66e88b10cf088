"""End-to-end tests that the output token IDs reflect every pipeline stage."""

import re
from collections import Counter

import corpus_pipeline
from loadlens.llm.pieces import coding
from tests.llm.corpus import (
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    make_document_rows,
    with_conflicting_columns,
)


def test_pipeline_handles_near_duplicates_pii_and_edge_cases(spark, corpus_dir):
    # The email address is synthetic.
    texts = [
        generate_text(300, 7),
        mutate_text(generate_text(300, 7), 2, 1),
        f"{generate_text(20, 8)} jo@example.com {generate_text(20, 9)}",
    ]
    injected_rows = [
        row | {"doc_id": 100 + row["doc_id"]}
        for row in make_document_rows(texts, source="a")
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + injected_rows)
    )
    rows = coding.decode(
        corpus_pipeline.run(spark, corpus_dir(documents=docs))
    ).collect()

    counts_by_id = Counter(row.doc_id for row in rows)
    assert not counts_by_id.keys() & {0, 1, 2, 3, 6, 101}
    assert [counts_by_id[doc_id] for doc_id in (100, 102, 8, None, 7)] == [
        3,
        3,
        3,
        3,
        1,
    ]
    decoded = {row.doc_id: row.decoded for row in rows}
    assert decoded[100] == texts[0] and decoded[102] == re.sub(
        r"\S+@\S+", "[EMAIL]", texts[2]
    )
    assert all(
        row.n_chars == len(row.decoded) and row.n_tokens == len(row.token_ids)
        for row in rows
    )


def test_each_stage_handles_empty_input(spark, no_docs, empty_dir):
    results = [stage(spark, no_docs, empty_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == no_docs.dtypes for result in results[:-1])
