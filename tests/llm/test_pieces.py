"""Tests that token IDs and decoded text match the SentencePiece library."""

import hashlib
import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loadlens.llm import jobs
from loadlens.llm.pieces import coding
from loadlens.llm.pieces.backtracking import Segmenter
from loadlens.llm.pieces.codec import codec_of
from tests.llm.corpus import by_id, make_edge_case_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "   ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "the",
    "e",
    "=",
    "-",
    "é",
    "语",
    "🧿",
    "\0",
    "�",
    "<s>",
    "<0x41>",
    "7",
]


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], coding.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model, add_bos=True, add_eos=True)


def test_segmenter_backtracks_when_longest_match_conflicts_with_bpe_merges():
    segmenter = Segmenter(
        {
            "a": 0,
            "b": 0,
            "c": 0,
            "d": 0,
            "cd": -1,
            "ab": -2,
            "abc": -3,
            "dab": -4,
            "cccc": -5,
        }
    )
    assert segmenter.split("abcd") == ["ab", "cd"]
    assert segmenter.split("abc?cccc") == ["abc", "?", "c", "c", "c", "c"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(model, library, texts):
    actual = [
        np.frombuffer(ids, "<i4").tolist()
        for ids in codec_of(model).encode(pa.array(texts))
    ]
    assert actual == [library.encode(text) for text in texts]


def test_encode_matches_sentencepiece_for_every_vocabulary_piece(model, library):
    texts = ["x" + library.id_to_piece(i) for i in range(library.get_piece_size())]
    actual = [
        np.frombuffer(ids, "<i4").tolist()
        for ids in codec_of(model).encode(pa.array(texts))
    ]
    assert actual == library.encode(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.integers(3, 300) | st.integers(3, 31_999) | st.sampled_from([0, 28_705])
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, ids):
    assert codec_of(model).decode(np.array([1, *ids, 2])) == library.decode(
        [1, *ids, 2]
    )


def test_corpus_token_digests_match_sentencepiece(spark, small_dir, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    texts = by_id(spark.read.parquet(f"{small_dir}/documents.parquet"), "text")
    assert sorted(jobs.token_digests(spark, small_dir).collect()) == [
        build_expected_row(*row) for row in sorted(texts.items())
    ]


def test_encodes_very_long_word(model, library):
    word = "a" * 50_000 + "=" * 50_001
    assert np.frombuffer(
        codec_of(model).encode(pa.array([word]))[0], "<i4"
    ).tolist() == library.encode(word)


def test_round_trips_edge_cases_and_handles_empty_input(odd_docs, no_docs, library):
    rows = coding.decode(coding.encode(odd_docs)).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        (row.token_ids, row.decoded) == (library.encode(row.text or ""), row.text or "")
        for row in rows
    )
    assert coding.encode(no_docs).isEmpty()


def test_null_and_out_of_vocabulary_ids_decode_as_unknown(spark, library):
    ids_df = spark.sql(
        "VALUES (0, NULL), (1, array(NULL, 99999)) AS ids(doc_id, token_ids)"
    )
    assert by_id(coding.decode(ids_df), "decoded") == {0: "", 1: library.decode([0, 0])}
