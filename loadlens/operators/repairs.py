"""Recovery of readings from lines that cleaning rejects only because of their formatting.

Only unambiguous formats are repaired. A two-digit year or a time without seconds could match
several timestamps, so such lines stay rejected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    isnotnull,
    isnull,
    regexp_replace,
    trim,
    when,
)

from loadlens.columns import POWER
from loadlens.functions.parsing import parse_date_time, parse_number
from loadlens.operators.filters import deduplicate_by_key, filter_without_pushdown

# Regex replacements for malformed fields: a unit suffix or decimal comma in the power,
# a year-first date, and a single-digit hour.
POWER_REPAIRS = {r" ?kW\z": "", r"^([+-]?[0-9]+),([0-9]+)\z": "$1.$2"}
DATE_REPAIRS = {r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z": "$3/$2/$1"}
TIME_REPAIRS = {r"^([0-9]:)": "0$1"}


def _apply_repairs(column: str, repairs: Mapping[str, str], needed: str) -> Column:
    text = trim(column)
    for pattern, replacement in repairs.items():
        text = regexp_replace(text, pattern, replacement)
    return when(col(needed), text)


def recover_readings(raw: DataFrame) -> DataFrame:
    """Recover a reading for each meter and timestamp with a repairable line but no valid one.

    Each row has the id and power of the repairable line with the lowest id, and flags for the
    fields that were repaired.
    """
    power = parse_number(POWER)
    time = parse_date_time("reading_date", "reading_time")
    repaired_columns = {
        POWER: _apply_repairs(POWER, POWER_REPAIRS, needed="power_repaired"),
        "reading_date": _apply_repairs(
            "reading_date", DATE_REPAIRS, needed="time_repaired"
        ),
        "reading_time": _apply_repairs(
            "reading_time", TIME_REPAIRS, needed="time_repaired"
        ),
    }
    lines = (
        raw.withColumns({"_power": power, "_time": time})
        .withColumns(
            {"power_repaired": isnull("_power"), "time_repaired": isnull("_time")}
        )
        .withColumns(repaired_columns)
        .withColumns(
            {POWER: coalesce("_power", power), "date_time": coalesce("_time", time)}
        )
        .select(
            "meter_id", "date_time", "line_id", POWER, "power_repaired", "time_repaired"
        )
    )
    valid = filter_without_pushdown(lines, isnotnull("date_time") & isnotnull(POWER))
    all_repaired = bool_and(col("power_repaired") | col("time_repaired")).alias(
        "_needed"
    )
    deduplicated = deduplicate_by_key(
        valid, ["meter_id", "date_time"], "line_id", all_repaired
    )
    return deduplicated.filter("_needed").drop("_needed")
