"""Partitioned Parquet tables with exactly-once appends of streaming micro-batches."""

from __future__ import annotations

import posixpath
from collections.abc import Collection
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, unix_date
from pyspark.sql.types import DateType, LongType, StructField, StructType

from loadlens.errors import InputError
from loadlens.functions.clock import calendar_date
from loadlens.sources import folders
from loadlens.sources.partitioned import GRAINS, PartitionedTable
from loadlens.sources.sinks import write_partitions

BATCH_COLUMN = "batch"
DAY_COLUMN = "stored_day"

# Batch ID for a full-table write, chosen to precede every streaming batch.
BASE_BATCH = -1

# A full table of readings is nearly a third smaller with zstd than with Snappy.
BASE_CODEC = "zstd"

# Parquet skips whole pages. At a tenth of the default page size, a single-day scan reads few extra rows.
PAGE_ROWS = 2000


class BatchedTable(PartitionedTable):
    """A partitioned table with one subfolder per batch in each partition.

    A retried batch overwrites its own folders and never reads its failed attempt as
    earlier data, so a stream can use the table as its state store.
    """

    def read_earlier(
        self, batch_id: int, partitions: Collection[int], *extra_fields: StructField
    ) -> DataFrame:
        """Read the rows written to the given partitions by batches before ``batch_id``."""
        read_schema = StructType(
            [*self.schema.fields, *extra_fields, StructField(BATCH_COLUMN, LongType())]
        )
        df = self._scan(self._folders(partitions), read_schema)
        return df.filter(col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)


@dataclass(frozen=True, eq=False)
class AppendedTable(BatchedTable):
    """A batched table whose files are sorted by `DAY_COLUMN`, which is derived from ``time`` on write."""

    time: str

    @classmethod
    def by_time(
        cls, spark: SparkSession, path: str, schema: StructType, time: str, grain: str
    ) -> AppendedTable:
        """Return the table at ``path``, partitioned by the ``time`` column at the given grain."""
        partition_name, partition_fn = GRAINS[grain]
        return cls(spark, path, schema, partition_name, partition_fn(time), time)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Rebalance a batch and append it to the table."""
        self._store(batch_id, self._placed(df), keep_others=True)

    def append_in_place(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch without rebalancing, for rows already evenly distributed by a shuffle."""
        self._store(batch_id, self._labelled(df), keep_others=True)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table without rebalancing."""
        self._store(BASE_BATCH, self._labelled(df), keep_others=False, codec=BASE_CODEC)

    def require_same_types(self) -> None:
        """Raise `InputError` if the column types written by `replace_all` differ from this table's schema."""
        base_paths = (
            posixpath.join(folder, f"{BATCH_COLUMN}={BASE_BATCH}")
            for folder in self._folders()
        )
        if base_path := next(
            (path for path in base_paths if folders.exists(self.spark, path)), None
        ):
            stored_types = dict(self.spark.read.parquet(base_path).dtypes)
            expected_types = {
                field.name: field.dataType.simpleString() for field in self.schema
            }
            if mismatched := [
                name
                for name in expected_types
                if stored_types.get(name, expected_types[name]) != expected_types[name]
            ]:
                raise InputError(
                    f"{self.path} has other types in {', '.join(mismatched)}; use a new folder"
                )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        paths = (
            posixpath.join(folder, f"{BATCH_COLUMN}={batch_id}")
            for folder in self._folders()
        )
        return self._scan(
            [path for path in paths if folders.exists(self.spark, path)], self.schema
        )

    def earlier_on_days_of(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Read rows from earlier batches for the dates present in ``df``.

        Only the matching partitions are listed, and the scan skips Parquet pages for other dates.
        """
        if not self.stored_partitions():
            return self.read([])
        partition_days = (
            df.select(self.partition_value, unix_date(calendar_date(self.time)))
            .distinct()
            .collect()
        )
        stored_df = self.read_earlier(
            batch_id,
            {partition for partition, _ in partition_days},
            StructField(DAY_COLUMN, DateType()),
        )
        return stored_df.filter(
            _in_day_ranges([day for _, day in partition_days])
        ).drop(DAY_COLUMN)

    def _store(
        self, batch_id: int, df: DataFrame, keep_others: bool, codec: str | None = None
    ) -> None:
        batch_df = df.withColumns(
            {DAY_COLUMN: calendar_date(self.time), BATCH_COLUMN: lit(batch_id)}
        )
        sorted_df = batch_df.sortWithinPartitions(
            self.partition_name, BATCH_COLUMN, DAY_COLUMN
        )
        write_partitions(
            sorted_df,
            self.path,
            self.partition_name,
            BATCH_COLUMN,
            keep_others=keep_others,
            page_rows=PAGE_ROWS,
            codec=codec,
        )


def _in_day_ranges(epoch_days: Collection[int]) -> Column:
    """Match `DAY_COLUMN` against runs of consecutive days; a long IN list would push down as a single range."""
    groups = groupby(
        enumerate(sorted(epoch_days)),
        key=lambda indexed_day: indexed_day[1] - indexed_day[0],
    )
    runs = ([day for _, day in group] for _, group in groups)
    predicates = [
        f"{DAY_COLUMN} >= date_from_unix_date({run[0]}) AND {DAY_COLUMN} <= date_from_unix_date({run[-1]})"
        for run in runs
    ]
    return expr(" OR ".join(predicates) or "false")
