"""Filtering, deduplication and hourly resampling of the readings feed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, isnotnull, max_by, min_by

from loadlens.columns import POWER
from loadlens.functions.clock import hour_start
from loadlens.functions.numbers import finite_or_null, is_finite
from loadlens.operators.filters import deduplicate_by_key

READING_KEY = ("meter_id", "read_at")


def usable(feed: DataFrame) -> DataFrame:
    """Return the rows with a timestamp and a finite power. Duplicates are kept."""
    return feed.filter(isnotnull("read_at") & is_finite(POWER))


def complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows in which all ``columns`` are finite."""
    return df.filter(reduce(and_, map(is_finite, columns)))


def once_per_id(feed: DataFrame) -> DataFrame:
    """Deduplicate usable rows by ``reading_id``. Redeliveries are identical in every column."""
    return usable(feed).dropDuplicates(["reading_id"])


def deduplicate_by_time(feed: DataFrame) -> DataFrame:
    """Keep the first usable row received (the lowest id) for each meter and timestamp."""
    return deduplicate_by_key(usable(feed), READING_KEY, "reading_id")


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Aggregate readings per meter and clock hour. Hours without readings are omitted."""
    return readings.groupBy("meter_id", hour_start("read_at").alias("hour_start")).agg(
        count("*").alias("readings"),
        avg(POWER).alias("avg_power"),
        F.min(POWER).alias("min_power"),
        F.max(POWER).alias("max_power"),
        min_by(POWER, "read_at").alias("first_power"),
        max_by(POWER, "read_at").alias("last_power"),
        avg(finite_or_null("voltage")).alias("avg_voltage"),
    )


def compute_hourly_loads(readings: DataFrame) -> DataFrame:
    """Compute the mean power, ``load_kw``, per meter and clock hour.

    The result has at most 8,784 rows per meter and year, so it can be joined or windowed by meter
    without skew.
    """
    return readings.groupBy("meter_id", hour_start("read_at").alias("hour_start")).agg(
        avg(POWER).alias("load_kw")
    )
