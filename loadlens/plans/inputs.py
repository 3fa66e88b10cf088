"""Load meter feed readings with calendar features, optionally deduplicated by id or by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.operators.blocks import Blocks
from loadlens.operators.features import with_calendar
from loadlens.operators.readings import once_per_id, deduplicate_by_time, usable
from loadlens.sources.tables import read_table


def load_readings_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid readings, including duplicates. Requires no shuffle."""
    return with_calendar(usable(read_table(spark, data_dir, "meter_feed")))


def load_unique_readings_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid readings, deduplicated by reading id."""
    return with_calendar(once_per_id(read_table(spark, data_dir, "meter_feed")))


def load_unique_readings_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid readings, deduplicated by meter and timestamp."""
    return with_calendar(
        deduplicate_by_time(read_table(spark, data_dir, "meter_feed", small_tasks=True))
    )


def plan_feed_blocks(spark: SparkSession, data_dir: str) -> Blocks:
    """Plan how to partition the feed across tasks for jobs that process readings in time order."""
    return Blocks.fitting(read_table(spark, data_dir, "meter_feed"))
