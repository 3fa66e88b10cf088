"""Count each document's private tokens, those that occur in no other document.

This is a group-by over every token in the corpus. One Spark row per token would shuffle several times
the size of the text, so tokens are packed into binary blocks and hash-partitioned into *cells* of about
a million. Each shuffle fans out to at most `FAN_OUT` routes (partition keys) to avoid small blocks; a
larger corpus needs more shuffle stages. Equal tokens are combined before each shuffle, so even a token
found in every document causes no skew. A document's tokens span many cells, so the per-cell counts are
also shuffled as packed blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.common.batches import (
    Batches,
    map_batches,
    get_bytes_and_offsets,
    find_runs,
    mix_bits,
)
from loadlens.llm.jaccard.shingles import iter_shingled_rows

CELL_TOKENS = 1 << 20
FAN_OUT = 4096

_SHARED = np.iinfo(np.int64).min
_LOW_HALF = (1 << 32) - 1
_PARCELS = "route bigint, cells binary, tails binary, owners binary"
_TALLIES = "route bigint, id_steps binary, counts binary"
_COUNTS = "doc_id bigint, n_private bigint"

# Keys (cell id in the high 32 bits, followed by the token's low 32 bits) and their owning document ids.
_Entries = tuple[np.ndarray, np.ndarray]


def count_private_tokens(texts: DataFrame, width: int, total_tokens: int) -> DataFrame:
    """Return ``doc_id`` and ``n_private`` for each ``(doc_id, text)`` row that has private tokens.

    Tokens within a cell are compared on only 32 bits, so collisions can undercount slightly but never overcount.
    """
    cells = total_tokens // CELL_TOKENS + 1
    span = 1
    while span * FAN_OUT < cells:
        span *= FAN_OUT
    blocks = map_batches(
        texts,
        partial(_emit_token_blocks, width=width, cells=cells, span=span),
        _PARCELS,
    )
    while span > 1:
        span //= FAN_OUT
        by_route = blocks.repartition("route").sortWithinPartitions("route")
        blocks = map_batches(
            by_route, partial(_merge_shuffle_blocks, span=span), _PARCELS
        )

    def count_cell_tokens(cell: pa.Table) -> pa.Table:
        return _count_by_owner(cell, routes=min(cells, FAN_OUT))

    count_blocks = blocks.groupBy("route").applyInArrow(count_cell_tokens, _TALLIES)
    partial_sums = map_batches(
        count_blocks.repartition("route").sortWithinPartitions("route"),
        _sum_document_counts,
        _COUNTS,
    )
    return partial_sums.groupBy("doc_id").agg(F.sum("n_private").alias("n_private"))


def _emit_token_blocks(batches: Batches, width: int, cells: int, span: int) -> Batches:
    entries = (
        (_encode_keys(tokens, cells), np.full(len(tokens), doc_id))
        for doc_id, tokens in iter_shingled_rows(batches, width)
    )
    return _build_shuffle_blocks(entries, span)


def _encode_keys(tokens: np.ndarray, cells: int) -> np.ndarray:
    return ((((tokens >> 32) & _LOW_HALF) % cells) << 32) | (tokens & _LOW_HALF)


def _build_shuffle_blocks(entries: Iterable[_Entries], span: int) -> Batches:
    """Buffer, combine and pack entries. Intermediate arrays stay unbound, so each is freed after the next step."""
    return starmap(
        partial(_pack, span=span), starmap(_combine_by_key, _buffer_entries(entries))
    )


def _merge_shuffle_blocks(batches: Batches, span: int) -> Batches:
    blocks = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    return _build_shuffle_blocks(map(_unpack, blocks), span)


def _count_by_owner(cell: pa.Table, routes: int) -> pa.Table:
    """Count a cell's private tokens per document. Ids are delta-encoded so that they compress well."""
    _, owners = _combine_by_key(*_unpack(cell.combine_chunks().to_batches()[0]))
    doc_ids, counts = np.unique(owners[owners != _SHARED], return_counts=True)
    order, bounds, route_ids = _sort_by_route(
        (mix_bits(doc_ids.view(np.uint64)) % routes).view(np.int64)
    )
    id_deltas = [
        np.diff(doc_ids[order[start:end]], prepend=0).tobytes() for start, end in bounds
    ]
    packed_counts = [
        counts[order[start:end]].astype(np.uint32).tobytes() for start, end in bounds
    ]
    return pa.table(
        {
            "route": route_ids,
            "id_steps": pa.array(id_deltas, "binary"),
            "counts": pa.array(packed_counts, "binary"),
        }
    )


def _sum_document_counts(batches: Batches) -> Batches:
    """Sum the partial counts per document, one buffer at a time."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["id_steps"], batch["counts"], strict=True)
    )
    partial_counts = (
        (
            np.frombuffer(id_deltas.as_py(), np.int64).cumsum(),
            np.frombuffer(counts.as_py(), np.uint32),
        )
        for id_deltas, counts in rows
    )
    for owners, counts in _buffer_entries(partial_counts):
        doc_ids, inverse = np.unique(owners, return_inverse=True)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_private": np.bincount(inverse, counts).astype(np.int64),
            }
        )


def _sort_by_route(
    routes: np.ndarray,
) -> tuple[np.ndarray, list[tuple[int, int]], np.ndarray]:
    """Return the indices of a stable sort by route, each route's bounds in that order, and the route ids."""
    sort_keys = np.sort((routes << 32) | np.arange(len(routes)))
    bounds = find_runs(sort_keys >> 32)
    return (
        sort_keys & _LOW_HALF,
        bounds,
        sort_keys[[start for start, _ in bounds]] >> 32,
    )


def _buffer_entries(entries: Iterable[_Entries]) -> Iterator[_Entries]:
    """Concatenate entries into chunks of about `CELL_TOKENS` elements."""
    buffer, size = [], 0
    for entry in entries:
        buffer.append(entry)
        size += len(entry[0])
        if size >= CELL_TOKENS:
            yield _drain_buffer(buffer)
            size = 0
    if size:
        yield _drain_buffer(buffer)


def _drain_buffer(buffer: list[_Entries]) -> _Entries:
    """Concatenate the buffered entries, then clear the buffer to avoid holding two copies in memory."""
    concatenated = tuple(map(np.concatenate, zip(*buffer, strict=True)))
    buffer.clear()
    return concatenated


def _combine_by_key(keys: np.ndarray, owners: np.ndarray) -> _Entries:
    """Deduplicate keys, marking repeated ones as `_SHARED`. Each owner's entries stay adjacent."""
    order = np.argsort(keys)
    is_duplicate = np.diff(keys[order]) == 0
    owners = owners.copy()
    owners[order[:-1][is_duplicate]] = _SHARED
    keep_mask = np.ones(len(keys), bool)
    keep_mask[order[1:][is_duplicate]] = False
    return keys[keep_mask], owners[keep_mask]


def _pack(keys: np.ndarray, owners: np.ndarray, span: int) -> pa.RecordBatch:
    """Pack one block per ``span`` cells. Runs of equal cells and owners compress in the shuffle."""
    order, bounds, route_ids = _sort_by_route((keys >> 32) // span)
    keys = keys[order]
    fields = {
        "cells": (keys >> 32).astype(np.uint32),
        "tails": keys.astype(np.uint32),
        "owners": owners[order],
    }
    offsets = np.array([0, *(end for _, end in bounds)], np.int32)
    return pa.record_batch(
        {"route": route_ids}
        | {name: _split_to_binary(values, offsets) for name, values in fields.items()}
    )


def _split_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array of ``values`` split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(parcels: pa.RecordBatch) -> _Entries:
    cells, low_bits, owners = (
        get_bytes_and_offsets(parcels[name])[0] for name in ("cells", "tails", "owners")
    )
    keys = (cells.view(np.uint32).astype(np.int64) << 32) | low_bits.view(np.uint32)
    return keys, owners.view(np.int64)
