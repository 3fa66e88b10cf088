"""Convert texts to sets of word shingles. A shingle's 64-bit hash is called a token."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loadlens.llm.common.batches import (
    TokenizedTexts,
    distinct,
    slice_batches,
    mix_bits,
)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct tokens in ascending order.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words is a single shingle, and
    a text with no words has none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    vocabulary_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64)[
        words.codes
    ]
    # ngram_hashes[k][i] is the hash of the k words starting at word i.
    ngram_hashes = [hashes[:0], hashes]
    for length in range(2, width + 1):
        ngram_hashes.append(mix_bits(ngram_hashes[-1][:-1]) + hashes[length - 1 :])
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        length = min(width, end - start)
        sets.append(
            distinct(ngram_hashes[length][start : end - length + 1].view(np.int64))
        )
    return sets


def iter_shingled_rows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple]:
    """Yield each row with its last column, which must be text, replaced by that text's tokens."""
    for batch in slice_batches(batches):
        *keys, texts = batch.columns
        yield from zip(
            *(key.to_pylist() for key in keys),
            build_shingle_sets(texts, width),
            strict=True,
        )
