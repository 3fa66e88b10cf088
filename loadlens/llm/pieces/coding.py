"""Encode documents to token IDs that match the sentencepiece library's output, and decode them.

``model_path`` is a local file on the driver; its contents are serialised with the tasks. It defaults
to `DEFAULT_MODEL` in the directory set by the TOKENIZER_DIR environment variable.

Null text is treated as empty and encodes to just the BOS and EOS IDs. Rows are processed independently
with no length limit, so duplicate rows get identical results and empty input produces empty output.
"""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from loadlens.errors import InputError
from loadlens.llm.common.batches import list_array, sanitize_utf8, with_computed_columns
from loadlens.llm.pieces.codec import ID_TYPE, codec_of

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``token_ids``, including BOS and EOS, and the token count ``n_tokens``."""
    batch_fn = partial(_encode, model=_read_model(model_path))
    return with_computed_columns(
        docs, sanitize_utf8(), batch_fn, "token_ids array<int>, n_tokens bigint"
    )


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, treating null arrays as empty and null IDs as unknown."""
    batch_fn = partial(_decode, model=_read_model(model_path))
    ids = coalesce(col("token_ids"), array()).cast("array<int>")
    return with_computed_columns(encoded_df, ids, batch_fn, "decoded string")


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode and decode in one pass, to check what a model would be trained on.

    Adds ``packed_ids`` (little-endian 32-bit integers) and ``n_tokens``, and replaces ``text`` with
    the decoded text.
    """
    batch_fn = partial(_round_trip, model=_read_model(model_path))
    return with_computed_columns(
        docs,
        sanitize_utf8(),
        batch_fn,
        "packed_ids binary, n_tokens bigint, text string",
    )


def _read_model(model_path: str | None) -> bytes:
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("Name a SentencePiece model, or set TOKENIZER_DIR")
    model = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    codec_of(model)
    return model


def _encode(texts: pa.Array, model: bytes) -> tuple[pa.Array, list[int]]:
    ids = [
        np.frombuffer(packed_ids, ID_TYPE)
        for packed_ids in codec_of(model).encode(texts)
    ]
    return list_array(ids), [len(row) for row in ids]


def _decode(lists: pa.Array, model: bytes) -> tuple[list[str]]:
    codec = codec_of(model)
    return ([codec.decode(ids.values.fill_null(-1).to_numpy()) for ids in lists],)


def _round_trip(texts: pa.Array, model: bytes) -> tuple[list, list, list]:
    codec = codec_of(model)
    packed_ids = codec.encode(texts)
    ids = [np.frombuffer(row, ID_TYPE) for row in packed_ids]
    return packed_ids, [len(row) for row in ids], [codec.decode(row) for row in ids]
