"""Utilities for running NumPy and Arrow code over text in size-bounded batches."""

from __future__ import annotations

import ctypes
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import loadlens
from loadlens.llm.common.expressions import text_or_empty

SLICE_BYTES = 1 << 20
# Just under two slices, so the last row of a batch rarely starts a third slice.
BATCH_BYTES = 2_000_000

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it even if it isn't installed."""
    archive = Path(SparkFiles.getRootDirectory(), "loadlens-code", "loadlens-code.zip")
    if archive.exists():
        return
    archive.parent.mkdir(exist_ok=True)
    package = Path(loadlens.__file__).parent
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(package.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(str(archive))


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that depends on this library.

    Spark's 10,000-row batches can hold tens of megabytes of text, with several copies in both the JVM and
    Python. Unless a byte limit is already configured, this sets it to `BATCH_BYTES` for the whole session.
    """
    spark = df.sparkSession
    distribute_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, BATCH_BYTES)

    def map_partition(batches: Batches) -> Batches:
        yield from function(batches)
        _release_memory()

    return df.mapInArrow(map_partition, schema)


def _release_memory() -> None:
    """Release freed memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def sanitize_utf8(name: str = "text") -> Column:
    """Make a text column safe for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty(name))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    added_ddl: str,
    without: Sequence[str] = (),
) -> DataFrame:
    """Add the columns declared in ``added_ddl``, replacing existing columns of the same name.

    ``compute`` receives about `SLICE_BYTES` of ``source`` per call, with no value split across calls, and
    returns an array or list for each new column. Spark can't prune columns that pass through Python, so
    list any that are no longer needed in ``without``.
    """
    added_schema = StructType.fromDDL(added_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    excluded_names = {name.lower() for name in (*added_schema.names, *without)}
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in excluded_names
    ]
    fields = [*passthrough_fields, *added_schema]
    # Use positional names so Spark doesn't parse special characters and the source column can't collide.
    schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )
    names = schema.names

    def append_columns(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            *passthrough, values = batch.columns
            computed = [
                pa.array(x, dtype)
                for x, dtype in zip(compute(values), arrow_types, strict=True)
            ]
            yield pa.record_batch([*passthrough, *computed], names)

    quoted_names = [
        "`" + field.name.replace("`", "``") + "`" for field in passthrough_fields
    ]
    input_df = df.select(*quoted_names, source).toDF(
        *names[: len(passthrough_fields)], "source"
    )
    return map_batches(input_df, append_columns, schema).toDF(
        *(field.name for field in fields)
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into slices with about `SLICE_BYTES` in the last column (strings or int lists)."""
    for batch in batches:
        values = batch.columns[-1]
        if pa.types.is_list(values.type):
            sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy()
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        for start, end in find_runs((np.cumsum(sizes) - sizes) // SLICE_BYTES):
            yield batch.slice(start, end - start)


def find_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each run of consecutive equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return (
        list(zip([0, *boundaries], [*boundaries, len(values)], strict=True))
        if len(values)
        else []
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` on integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between consecutive offsets. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    return sums


def list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array from one or more NumPy arrays."""
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate(arrays)
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts, so per-word work runs once per ``vocabulary`` entry.

    Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenise texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if non_empty.all() else tokens.filter(non_empty)
        ).dictionary_encode()
        offsets = lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one scalar or row per vocabulary entry) over the words of each text."""
        return segment_sum(word_values.take(self.codes, axis=0), self.offsets)
