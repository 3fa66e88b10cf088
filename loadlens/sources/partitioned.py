"""Hive-style partitioned Parquet tables with partition pruning on read."""

from __future__ import annotations

import posixpath
from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64, year
from pyspark.sql.types import StructType

from loadlens.errors import InputError
from loadlens.functions import ColumnOrName, column_named
from loadlens.functions.clock import day_number, month_number
from loadlens.sources import folders
from loadlens.sources.sinks import is_written
from loadlens.sources.tables import create_local_dataframe

METER_BUCKETS = 16

# Maps each time grain to its partition column and the function that derives it from a timestamp.
GRAINS = {
    "year": ("year", year),
    "month": ("year_month", month_number),
    "day": ("year_month_day", day_number),
}

# The folder where compaction backs up rows before overwriting, and the marker for a restored backup.
COPIES_DIR = "_copies"
RESTORED_MARKER = "_restored"


def list_unrestored_copies(spark: SparkSession, path: str) -> list[str]:
    """List backups left by interrupted compactions, which may hold rows missing from the table."""
    copy_paths = (
        posixpath.join(path, COPIES_DIR, name)
        for name in folders.list_names(spark, posixpath.join(path, COPIES_DIR))
    )
    return [
        copy_path
        for copy_path in copy_paths
        if is_written(spark, copy_path)
        and not folders.exists(spark, posixpath.join(copy_path, RESTORED_MARKER))
    ]


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A plain Parquet table at ``path``, which any Spark job can also read directly.

    Attributes:
        schema: The table schema, which may omit the partition column.
        partition_name: The name of the partition column.
        partition_value: The expression that computes a row's integer partition value.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_name: str
    partition_value: Column

    @classmethod
    def by_month(
        cls, spark: SparkSession, path: str, schema: StructType, time: ColumnOrName
    ) -> Self:
        """Return a table partitioned by month, for batches that mostly affect recent months."""
        return cls.by_time(spark, path, schema, time, "month")

    @classmethod
    def by_time(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: ColumnOrName,
        grain: str,
    ) -> Self:
        """Return a table partitioned by one of the `GRAINS`. Finer grains rewrite less for late-arriving rows."""
        if grain not in GRAINS:
            raise InputError(f"Choose the grain from {', '.join(GRAINS)}")
        partition_name, partition_fn = GRAINS[grain]
        return cls(spark, path, schema, partition_name, partition_fn(time))

    @classmethod
    def by_meter(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        num_buckets: int = METER_BUCKETS,
    ) -> Self:
        """Return a hash-partitioned table with one row per meter, which does not grow over time."""
        bucket = pmod(xxhash64("meter_id"), num_buckets).cast("int")
        return cls(spark, path, schema, "meter_bucket", bucket)

    def at_path(self, path: str) -> Self:
        """Return a table with the same layout at another path."""
        return replace(self, path=path)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        return self._scan(self._folders(partitions), self.schema)

    def stored_partitions(self) -> set[int]:
        """Return the partition values that exist in storage."""
        prefix = f"{self.partition_name}="
        entries = folders.list_names(self.spark, self.path)
        if any("=" in name and not name.startswith(prefix) for name in entries):
            raise InputError(f"{self.path} is not partitioned by {self.partition_name}")
        if COPIES_DIR in entries and list_unrestored_copies(self.spark, self.path):
            raise InputError(
                f"A compaction of {self.path} was stopped; run it again first"
            )
        return {
            int(name.removeprefix(prefix))
            for name in entries
            if name.startswith(prefix)
        }

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            value for (value,) in df.select(self.partition_value).distinct().collect()
        }

    def _folders(self, partitions: Collection[int] | None = None) -> list[str]:
        existing_partitions = self.stored_partitions()
        selected_partitions = (
            existing_partitions
            if partitions is None
            else existing_partitions.intersection(partitions)
        )
        return [self._folder_of(partition) for partition in sorted(selected_partitions)]

    def _scan(self, paths: Collection[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*map(column_named, schema.names))

    def _placed(self, df: DataFrame) -> DataFrame:
        """Rebalance for writing, so small partitions get one file and large ones are split across tasks."""
        return self._labelled(df).hint("rebalance", self.partition_name)

    def _labelled(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and add the partition column."""
        return df.select(*map(column_named, self.schema.names)).withColumn(
            self.partition_name, self.partition_value
        )

    def _folder_of(self, partition: int) -> str:
        return self._inside(f"{self.partition_name}={partition}")

    def _inside(self, *parts: str) -> str:
        return posixpath.join(self.path, *parts)
