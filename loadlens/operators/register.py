"""Meter attributes from the meter register, with defaults for missing values.

The register grows with the readings, so it is joined after they have been aggregated, or through
`loadlens.operators.joins.join_lookup`. These expressions apply after such a left join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, trim, when

from loadlens.functions.numbers import is_finite

UNKNOWN = "unknown"
DEFAULT_INTERVAL_SECONDS = 60


def normalize_category(column: str) -> Column:
    """Trim and lowercase a free-text ``district`` or ``dwelling``; `UNKNOWN` if null or blank."""
    return when(trim(column) != "", lower(trim(column))).otherwise(UNKNOWN)


def with_category(aggregates: DataFrame, meters: DataFrame, column: str) -> DataFrame:
    """Join a normalized category onto rows already aggregated to a bounded number per meter."""
    joined = aggregates.join(meters.select("meter_id", column), "meter_id", "left")
    return joined.withColumn(column, normalize_category(column))


def planned_interval() -> Column:
    """Return the maximum expected interval between a meter's readings, in seconds."""
    seconds = col("interval_seconds")
    return when(seconds > 0, seconds).otherwise(DEFAULT_INTERVAL_SECONDS).cast("bigint")


def get_power_limits(meters: DataFrame) -> DataFrame:
    """Return the contracted power limit, ``contract_kw``, of each meter that has one."""
    return meters.filter(is_finite("contract_kw")).select("meter_id", "contract_kw")
