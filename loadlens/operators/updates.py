"""Merge rules for applying deliveries, corrections and late readings to stored tables.

Each rule aggregates stored and incoming rows together. The result does not depend on the order or
batching of the incoming rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    trim,
    when,
    year,
)

from loadlens.columns import POWER
from loadlens.functions import column_named
from loadlens.functions.numbers import is_finite
from loadlens.functions.statistics import merge_power_totals
from loadlens.operators.cleaning import with_rejection_reason
from loadlens.operators.features import with_calendar
from loadlens.operators.readings import READING_KEY, usable


def parse_deliveries(raw: DataFrame) -> DataFrame:
    """Parse raw lines into the schema of the stored readings table, in a single pass.

    For rejected lines, the ``invalid`` struct holds the original line and the rejection ``reason``.
    """
    rejected_record = struct(*map(column_named, raw.columns), "reason")
    return with_rejection_reason(raw).select(
        "meter_id",
        "date_time",
        "line_id",
        col("_power").alias(POWER),
        "received_at",
        when(isnotnull("reason"), rejected_record).alias("invalid"),
    )


def latest_deliveries(delivered: DataFrame) -> DataFrame:
    """Return the last line received per meter and timestamp, breaking ties by highest id."""
    latest = F.max(struct("received_at", "line_id", POWER)).alias("latest")
    return (
        delivered.groupBy("date_time", "meter_id")
        .agg(latest)
        .select("meter_id", "date_time", "latest.*")
    )


def _change_kind() -> Column:
    return lower(trim("change_kind"))


def _correction_rejection_reason() -> Column:
    return (
        when(isnull("read_at"), "no_time")
        .when(_change_kind() == "delete", None)
        .when((_change_kind() == "replace") & is_finite(POWER), None)
        .when(_change_kind() == "replace", "no_value")
        .otherwise("unknown_kind")
    )


def unusable_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that cannot be applied, with the rejection reason in ``fault``."""
    return corrections.withColumn("fault", _correction_rejection_reason()).filter(
        isnotnull("fault")
    )


def feed_to_versions(feed: DataFrame) -> DataFrame:
    """Convert usable feed rows to base versions, which any correction overrides."""
    return usable(feed).select(
        *READING_KEY,
        POWER,
        "reading_id",
        lit(None).cast("timestamp_ntz").alias("issued_at"),
        lit(None).cast("bigint").alias("correction_id"),
    )


def corrections_to_versions(corrections: DataFrame) -> DataFrame:
    """Convert usable corrections to reading versions. Deletes become tombstones with null power."""
    return corrections.filter(_correction_rejection_reason().isNull()).select(
        *READING_KEY,
        when(_change_kind() == "replace", col(POWER)).alias(POWER),
        lit(None).cast("bigint").alias("reading_id"),
        "issued_at",
        "correction_id",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest correction per meter and timestamp, or else the reading with the lowest id.

    A corrected reading keeps that id, to show that the meter sent an original. Deletes are kept as
    tombstones, so that an older, late-arriving replacement cannot undo them.
    """
    inverted_id = bitwise_not("reading_id").alias("rank")
    latest = F.max(struct("issued_at", "correction_id", inverted_id, POWER)).alias(
        "latest"
    )
    return (
        versions.groupBy("read_at", "meter_id")
        .agg(F.min("reading_id").alias("reading_id"), latest)
        .select(*READING_KEY, "reading_id", "latest.*")
        .drop("rank")
    )


def get_current_readings(versions: DataFrame) -> DataFrame:
    """Drop tombstones from the output of `latest_versions` and add each reading's ``origin``."""
    origin = (
        when(isnull("correction_id"), "meter")
        .when(isnotnull("reading_id"), "replaced")
        .otherwise("inserted")
    )
    return versions.filter(isnotnull(POWER)).select(
        *READING_KEY, POWER, origin.alias("origin"), "correction_id"
    )


def monthly_totals(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute peak and off-peak totals and the last arrival year per reading month and ``keys``.

    ``readings`` must have one row per ``reading_id``.
    """
    per_reading_totals = with_calendar(readings).withColumns(
        {
            "readings": lit(1),
            "total_power": col(POWER),
            "max_power": col(POWER),
            "last_batch": year("received_at"),
        }
    )
    return summed_totals(per_reading_totals, *keys)


def summed_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Merge the `monthly_totals` of disjoint sets of readings."""
    return totals.groupBy(*keys, "year", "month", "is_peak_hour").agg(
        *merge_power_totals(), F.max("last_batch").alias("last_batch")
    )
