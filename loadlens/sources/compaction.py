"""Small-file compaction for continuously loaded, partitioned Parquet tables.

Partition overwrites are not atomic, so rows are first backed up to a folder inside the table.
An interrupted run leaves its backup behind, and the next run restores the partitions from it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lag,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadlens.errors import InputError
from loadlens.sources import folders
from loadlens.sources.appended import BASE_BATCH, BATCH_COLUMN, PAGE_ROWS
from loadlens.sources.partitioned import (
    COPIES_DIR,
    RESTORED_MARKER,
    list_unrestored_copies,
)
from loadlens.sources.sinks import mark_written, write_partitions
from loadlens.sources.tables import create_local_dataframe

TARGET_FILE_BYTES = 128_000_000

# Holds an empty marker for each file set verified as compact, so it isn't scanned again.
_VERIFIED = "_compact"
# Streaming file sink log. When it is present, readers see only the files it lists.
_FILE_SINK_LOG = "_spark_metadata"


def compact_table(
    spark: SparkSession, path: str, time: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions as needed into files of about ``target_bytes``, each sorted by ``time``.

    A partition is skipped if its files are sorted, none exceeds twice the target, and it holds at least
    a quarter of the target per file beyond the first. In a streaming table, all batches except the
    latest are merged into one. Concurrent writes to the table are not supported.

    Returns one row per partition: its value, ``files_before``, ``files_after`` and ``bytes_after``.
    """
    if not folders.exists(spark, path):
        raise InputError(f"There is no table at {path}")
    entries = folders.list_names(spark, path)
    copy_paths = list_unrestored_copies(spark, path)
    copy_entries = [
        name
        for copy_path in copy_paths
        for name in folders.list_names(spark, copy_path)
    ]
    partition_keys = {
        name.partition("=")[0] for name in entries + copy_entries if "=" in name
    }
    table = _PartitionLayout(spark, path, min(partition_keys, default="partition"))
    stats_before = table.sizes()
    if "" in stats_before or _FILE_SINK_LOG in entries:
        raise InputError(
            f"{path} is not plain Parquet in folders of one partition column"
        )

    to_compact = _find_partitions_to_compact(
        table, stats_before, time, target_bytes
    ).union(*(table.at(copy_path).values() for copy_path in copy_paths))
    if to_compact:
        _rewrite_partitions(
            table,
            _recover_rows(table, stats_before, to_compact, copy_paths),
            copy_paths,
            time,
            target_bytes,
        )
    stats_after = table.sizes() if to_compact else stats_before
    for stats in stats_after.values():
        if not folders.exists(
            spark,
            marker := posixpath.join(path, _VERIFIED, stats.seal(time, target_bytes)),
        ):
            folders.touch(spark, marker)
    summary_rows = [
        {
            "partition": value,
            "files_before": stats_before[value].files if value in stats_before else 0,
            "files_after": stats.files,
            "bytes_after": stats.bytes,
        }
        for value, stats in stats_after.items()
    ]
    return create_local_dataframe(
        spark,
        summary_rows,
        "partition string, files_before bigint, files_after bigint, bytes_after bigint",
    )


@dataclass(frozen=True)
class _PartitionStats:
    files: int
    bytes: int
    largest: int
    newest_batch: int | None
    digest: str

    def seal(self, time: str, target_bytes: int) -> str:
        return f"{self.digest}-{time}-{target_bytes}"


@dataclass(frozen=True)
class _PartitionLayout:
    """A Hive-style layout with one ``<key>=<value>`` folder per partition. Values are kept as strings."""

    spark: SparkSession
    path: str
    key: str

    def at(self, path: str) -> _PartitionLayout:
        return _PartitionLayout(self.spark, path, self.key)

    def values(self) -> set[str]:
        entries = folders.list_names(self.spark, self.path)
        return {
            name.partition("=")[2]
            for name in entries
            if name.startswith(f"{self.key}=")
        }

    def folder(self, value: str) -> str:
        return posixpath.join(self.path, f"{self.key}={value}")

    def named_in(self, path_col: str, group_index: int = 1) -> Column:
        """Extract the partition value (group 1) or batch ID (group 2) from a file path; empty if absent."""
        return regexp_extract(
            path_col,
            f".*/{self.key}=([^/]*)/(?:{BATCH_COLUMN}=([^/]*)/)?[^/]*$",
            group_index,
        )

    def sizes(self) -> dict[str, _PartitionStats]:
        """Return file statistics for each partition with data files, without opening the files."""
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        value, batch_id = (self.named_in("path", group_index) for group_index in (1, 2))
        digest = F.hex(bit_xor(xxhash64("path", "length")))
        aggregates = (
            count("*"),
            F.sum("length"),
            F.max("length"),
            F.max(batch_id.try_cast("bigint")),
            digest,
        )
        return {
            value: _PartitionStats(*metrics)
            for value, *metrics in reader.load(self.path)
            .groupBy(value)
            .agg(*aggregates)
            .collect()
        }

    def read(
        self, partitions: Collection[str], schema: StructType | None = None
    ) -> DataFrame:
        paths = [self.folder(value) for value in sorted(partitions)]
        if schema is None:
            inferred_df = self.spark.read.options(
                basePath=self.path, mergeSchema=True
            ).parquet(*paths)
            schema = inferred_df.withColumn(
                self.key, col(self.key).cast("string")
            ).schema
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .to(schema)
        )


def _find_partitions_to_compact(
    table: _PartitionLayout,
    partition_stats: dict[str, _PartitionStats],
    time: str,
    target_bytes: int,
) -> set[str]:
    """Return the partitions with too many files, oversized files or unsorted files."""
    verified = set(
        folders.list_names(table.spark, posixpath.join(table.path, _VERIFIED))
    )
    unverified = {
        value: stats
        for value, stats in partition_stats.items()
        if stats.seal(time, target_bytes) not in verified
    }
    to_compact = {
        value
        for value, stats in unverified.items()
        if (stats.files - 1) * target_bytes > 4 * stats.bytes
        or stats.largest > 2 * target_bytes
    }
    if needs_sort_check := unverified.keys() - to_compact:
        df = table.spark.read.parquet(
            *map(table.folder, needs_sort_check), recursiveFileLookup=True
        )
        # Wrap the timestamp in a struct so null compares as the lowest value instead of yielding null.
        positions_df = df.select(
            struct(time).alias("time"), "_metadata.file_path", "_metadata.row_index"
        )
        previous_time = lag("time").over(
            Window.partitionBy("file_path").orderBy("row_index")
        )
        out_of_order_df = positions_df.withColumn("earlier", previous_time).filter(
            col("earlier") > col("time")
        )
        partitions_df = out_of_order_df.select(table.named_in("file_path")).distinct()
        to_compact.update(value for (value,) in partitions_df.collect())
    return to_compact


def _rewrite_partitions(
    table: _PartitionLayout,
    rows: DataFrame,
    previous_copy_paths: list[str],
    time: str,
    target_bytes: int,
) -> None:
    spark = table.spark
    with folders.scratch_folder(
        spark, posixpath.join(table.path, COPIES_DIR)
    ) as copy_path:
        write_partitions(rows, copy_path, table.key, keep_others=False)
        mark_written(spark, copy_path)
        for previous_path in previous_copy_paths:
            folders.touch(spark, posixpath.join(previous_path, RESTORED_MARKER))
        _publish(table, table.at(copy_path), rows.schema, time, target_bytes)
        folders.touch(spark, posixpath.join(copy_path, RESTORED_MARKER))


def _recover_rows(
    table: _PartitionLayout,
    partition_stats: dict[str, _PartitionStats],
    partitions: set[str],
    copy_paths: list[str],
) -> DataFrame:
    """Combine partitions with backups from interrupted runs, keeping each row's maximum count in any source."""
    source_dfs = [
        copy.read(copy.values()) for copy in map(table.at, copy_paths) if copy.values()
    ]
    if existing_partitions := partitions.intersection(partition_stats):
        df = table.read(existing_partitions)
        if batch_ids := [
            stats.newest_batch
            for stats in partition_stats.values()
            if stats.newest_batch is not None
        ]:
            # Only the latest batch can be retried, so it must keep its own folders.
            batch_id = col(BATCH_COLUMN)
            df = df.withColumn(
                BATCH_COLUMN,
                when(batch_id == max(batch_ids), batch_id).otherwise(BASE_BATCH),
            )
        source_dfs.append(df)
    return reduce(
        lambda acc, source_df: acc.union(source_df.to(acc.schema).exceptAll(acc)),
        source_dfs,
    )


def _publish(
    table: _PartitionLayout,
    copy: _PartitionLayout,
    schema: StructType,
    time: str,
    target_bytes: int,
) -> None:
    file_counts = {
        value: max(1, round(stats.bytes / target_bytes))
        for value, stats in copy.sizes().items()
    }

    def repartition_and_sort(partitions: list[str], *sort_cols: str) -> DataFrame:
        """Assign one sorted task per output file. Hashing the input partition ID helps spread duplicate rows."""
        cumulative_counts = list(accumulate(file_counts[value] for value in partitions))
        row_hash = xxhash64(struct("*"), spark_partition_id())
        offset = pmod(
            row_hash,
            _lookup_by_partition(
                table.key, partitions, [file_counts[value] for value in partitions]
            ),
        )
        task_id = (
            _lookup_by_partition(table.key, partitions, cumulative_counts) - 1 - offset
        ).cast("int")
        repartitioned_df = (
            copy.read(partitions, schema)
            .withColumn("_task", task_id)
            .repartitionById(cumulative_counts[-1], col("_task"))
        )
        return repartitioned_df.drop("_task").sortWithinPartitions(*sort_cols, time)

    if BATCH_COLUMN in set(schema.names) - {table.key}:
        for value in file_counts:
            df = repartition_and_sort([value], BATCH_COLUMN).drop(table.key)
            write_partitions(
                df,
                table.folder(value),
                BATCH_COLUMN,
                keep_others=False,
                page_rows=PAGE_ROWS,
            )
    elif file_counts:
        write_partitions(
            repartition_and_sort(sorted(file_counts), table.key),
            table.path,
            table.key,
            keep_others=True,
        )


def _lookup_by_partition(key: str, partitions: list[str], numbers: list[int]) -> Column:
    return map_from_arrays(lit(partitions), lit(numbers))[col(key)]
