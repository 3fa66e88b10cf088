"""Deduplicate streaming readings, with no limit on how late a redelivery can arrive.

Duplicates within a batch are reduced before the shuffle, so a sender stuck in a retry loop does not
cause skew. Duplicates across batches are removed by an anti join with previously ingested rows.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadlens.columns import POWER
from loadlens.functions.clock import day_number
from loadlens.operators.readings import READING_KEY, usable
from loadlens.sources.appended import BATCH_COLUMN, AppendedTable, BatchedTable
from loadlens.sources.sinks import write_parquet
from loadlens.streaming.runner import StreamJob


def read_meter_stream(job: StreamJob, data_dir: str) -> DataFrame:
    """Stream usable feed rows, including duplicates: ID, meter, event time, power and first receipt time."""
    feed_df = usable(job.read(data_dir, "meter_feed"))
    return feed_df.select("reading_id", *READING_KEY, POWER, "received_at")


def _deduplicate_batch(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return batch_df.dropDuplicates(["reading_id"]).join(
        existing_df, "reading_id", "left_anti"
    )


class DeduplicationLog(BatchedTable):
    """Log of unique readings, partitioned by each batch's latest receipt day and its batch ID.

    A redelivery keeps its original ``received_at``, so the original row can only be in the partition
    for that day or a later one. A batch's lookback therefore depends only on the receipt times of
    its redeliveries, regardless of how old its readings are.
    """

    @classmethod
    def at(cls, spark: SparkSession, path: str, schema: StructType) -> DeduplicationLog:
        """Return the log at ``path``. The schema must include ``reading_id`` and ``received_at``."""
        return cls(spark, path, schema, "received_until", day_number("received_at"))

    def take_in(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return a batch's new readings. Replaying the batch yields the same rows."""
        received_day = self.partition_value
        bounds_df = batch_df.agg(
            F.min(received_day),
            F.max(received_day),
            F.min("reading_id"),
            F.max("reading_id"),
        )
        min_day, max_day, min_id, max_id = bounds_df.first()
        if min_day is None:
            return self.read([])
        candidate_partitions = [
            partition for partition in self.stored_partitions() if partition >= min_day
        ]
        in_id_range = col("reading_id").between(min_id, max_id)
        existing_df = self.read_earlier(batch_id, candidate_partitions).filter(
            in_id_range
        )
        batch_path = posixpath.join(
            self._folder_of(max_day), f"{BATCH_COLUMN}={batch_id}"
        )
        return write_parquet(_deduplicate_batch(batch_df, existing_df), batch_path)


def ingest_new_readings(
    table: AppendedTable, batch_id: int, batch_df: DataFrame
) -> DataFrame:
    """Append and return new readings, like `DeduplicationLog.take_in`, for a table also queried by event time."""
    table.append(
        batch_id,
        _deduplicate_batch(batch_df, table.earlier_on_days_of(batch_id, batch_df)),
    )
    return table.read_batch(batch_id)
