"""Helpers for materialisation, ranking, bounded sampling and id joins, using native DataFrame operations."""

from __future__ import annotations

import posixpath
import uuid
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    try_element_at,
    xxhash64,
)

from loadlens.errors import InputError
from loadlens.sources.folders import get_shared_folder
from loadlens.sources.tables import create_local_dataframe

# With a few numeric columns per row, this keeps the broadcast hash table under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
MAX_STRATA = 500


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise a DataFrame as a new Parquet table that survives executor loss, and read it back.

    The table is written under ``folder``, which defaults to the session's shared folder.
    """
    spark = rows.sparkSession
    path = posixpath.join(
        folder or get_shared_folder(spark), f"table-{uuid.uuid4().hex}"
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_join_if_small(
    wide_df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join text rows to a materialised lookup table with a few numeric columns.

    The lookup table is counted first and broadcast if it has at most `MAX_BROADCAST_ROWS` rows,
    which avoids shuffling the text. Otherwise both sides are shuffled.
    """
    can_broadcast = lookup_df.count() <= MAX_BROADCAST_ROWS
    return wide_df.join(broadcast(lookup_df) if can_broadcast else lookup_df, on, how)


def with_rank(rows: DataFrame, order: Column, folder: str | None = None) -> DataFrame:
    """Add a zero-based global ``rank`` column sorted by ``order``, which must have no ties.

    Rows are numbered within range partitions, and only the partition sizes are collected to the driver.
    """
    partitioned = rows.repartitionByRange(order).select(
        struct("*").alias("row"), spark_partition_id().alias("range")
    )
    partitioned = stored(partitioned, folder)
    sizes = dict(sorted(partitioned.groupBy("range").count().collect()))
    offsets = zip(sizes, accumulate(sizes.values(), initial=0), strict=False)
    offsets_df = create_local_dataframe(
        rows.sparkSession,
        [{"range": r, "rank": n} for r, n in offsets],
        "range int, rank bigint",
    )
    joined = partitioned.join(broadcast(offsets_df), "range").select("row.*", "rank")
    local_rank = F.row_number().over(Window.partitionBy("rank").orderBy(order)) - 1
    return joined.withColumn("rank", col("rank") + local_rank)


def uniform(*keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys and seed to a deterministic uniform value in the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *keys), 12)
    return (bits.cast("double") + 0.5) / float(2**52)


def bounded_sample(
    rows: DataFrame, size: int, key: Column | str, stratum: str | None = None
) -> DataFrame:
    """Sample at most ``size`` rows for model fitting, either overall or per non-null ``stratum``.

    Selects the rows with the smallest hash of ``key``, so the result is independent of partitioning.
    A hash threshold estimated from row counts limits the shuffle to about twice ``size`` rows per stratum.
    Rows are deduplicated by key, so duplicates can neither dominate the sample nor skew a task.
    """
    group = col(stratum).cast("string") if stratum else lit("")
    counts = rows.groupBy(group).count().dropna().limit(MAX_STRATA + 1).collect()
    if len(counts) > MAX_STRATA:
        raise InputError(f"{stratum} has more than {MAX_STRATA} distinct values")
    if not counts:
        return rows.limit(0)
    fractions = map_from_arrays(
        lit([name for name, _ in counts]), lit([(2 * size + 50) / n for _, n in counts])
    )
    key_hash = uniform(key)
    row_number = F.row_number().over(Window.partitionBy("stratum").orderBy("draw"))
    return (
        rows.filter(key_hash < try_element_at(fractions, group))
        .select(
            struct("*").alias("row"), group.alias("stratum"), key_hash.alias("draw")
        )
        .dropDuplicates(["stratum", "draw"])
        .withColumn("place", row_number)
        .filter(col("place") <= size)
        .select("row.*")
    )


def sample_excerpt(text: Column, length: int) -> Column:
    """Extract a training excerpt of at most ``length`` characters, at an offset derived from the text's hash."""
    max_offset = greatest(F.length(text) - length, lit(0))
    return substring(text, (uniform(text) * (max_offset + 1)).cast("int") + 1, length)
