"""Aggregations for live meter monitoring. Each result can be updated incrementally.

``readings`` has one row per ``reading_id``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, lit, max_by, struct

from loadlens.columns import POWER
from loadlens.functions.clock import hour_start, time_window
from loadlens.functions.numbers import finite_or_null
from loadlens.functions.statistics import power_totals, merge_power_totals
from loadlens.operators import timeline
from loadlens.operators.joins import join_lookup
from loadlens.operators.register import get_power_limits, with_category

# A gap longer than this between a meter's readings ends its recording session.
SESSION_GAP = timedelta(hours=2)

# An alert needs at least this many overloads in a sliding window with this duration and slide.
ALERT_OVERLOADS = 2
ALERT_WINDOW = timedelta(minutes=60)
ALERT_SLIDE = timedelta(minutes=15)
ALERT_KEY = ("meter_id", "window_start")


def aggregate_district_hours(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute the count and the total, mean and maximum power per district and clock hour.

    Readings are pre-aggregated per meter and hour, so the join to the meter register has no hot key.
    """
    hour = hour_start("read_at").alias("hour_start")
    meter_hours = readings.groupBy("meter_id", hour).agg(*power_totals(POWER))
    return summed_district_hours(with_category(meter_hours, meters, "district"))


def summed_district_hours(hours: DataFrame) -> DataFrame:
    """Merge `aggregate_district_hours` results from disjoint sets of readings."""
    return hours.groupBy("district", "hour_start").agg(*merge_power_totals())


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return each meter's latest reading, breaking ties by lowest id. Duplicates have no effect."""
    voltage = finite_or_null("voltage").alias("voltage")
    reading = struct("reading_id", "read_at", POWER, voltage, "received_at")
    latest_then_lowest_id = struct("read_at", bitwise_not("reading_id"))
    return (
        readings.groupBy("meter_id")
        .agg(max_by(reading, latest_then_lowest_id).alias("latest"))
        .select("meter_id", "latest.*")
    )


def sessionize_readings(readings: DataFrame) -> DataFrame:
    """Group each meter's readings into sessions separated by gaps longer than `SESSION_GAP`.

    Readings in a tumbling window of that length always share a session, so they are pre-aggregated
    per window. This leaves at most twelve rows per meter and day to sort.
    """
    windowed = readings.groupBy("meter_id", time_window("read_at", SESSION_GAP))
    return joined_sessions(windowed.agg(*timeline.reading_span_aggregates()))


def joined_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions from separate `sessionize_readings` results that are within `SESSION_GAP`."""
    return timeline.merge_spans(sessions, SESSION_GAP)


def overloads(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return readings above their meter's contracted power limit, with the limit as ``contract_kw``.

    Most readings are below even the lowest limit, so they are filtered out before the join.
    """
    limits = get_power_limits(meters)
    (lowest_limit,) = limits.agg(F.min("contract_kw")).first()
    candidates = readings.filter(col(POWER) > lit(lowest_limit))
    return join_lookup(candidates, limits, "meter_id").filter(
        col(POWER) > col("contract_kw")
    )


def count_overloads_by_window(overload_readings: DataFrame) -> DataFrame:
    """Count `overloads` per meter and sliding window; each overload falls in several windows."""
    window_start = time_window("read_at", ALERT_WINDOW, ALERT_SLIDE)["start"].alias(
        "window_start"
    )
    return overload_readings.groupBy("meter_id", window_start).agg(
        count("*").alias("overloads"),
        F.max(POWER).alias("max_power"),
        F.max("contract_kw").alias("contract_kw"),
    )


def alerts(overload_readings: DataFrame) -> DataFrame:
    """Return the windows from `count_overloads_by_window` with at least `ALERT_OVERLOADS` overloads."""
    return count_overloads_by_window(overload_readings).filter(
        col("overloads") >= ALERT_OVERLOADS
    )
