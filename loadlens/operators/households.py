"""Per-household reports. ``readings`` has one row per meter and timestamp, with calendar features."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    hour,
    hypot,
    inline,
    least,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from loadlens.columns import POWER, SUB_METERS
from loadlens.functions.calendar import in_peak
from loadlens.functions.clock import SECONDS_PER_HOUR, seconds_between
from loadlens.functions.numbers import finite_or_null, is_finite
from loadlens.operators.blocks import WHOLE_DAYS, Blocks
from loadlens.operators.cleaning import clean_numeric_columns
from loadlens.operators.register import planned_interval, get_power_limits
from loadlens.operators.timeline import find_runs, with_neighbours

# The permitted supply voltage: 230 V +/- 10%.
LOW_VOLTAGE = 207
HIGH_VOLTAGE = 253

WATT_HOURS_PER_KWH = 1000


def summarise_households(readings: DataFrame) -> DataFrame:
    """Compute summary statistics per household, including peak and off-peak mean power."""
    is_peak = col("is_peak_hour") == 1
    power_desc_key = struct((-col(POWER)).alias("negated"), "read_at")
    return readings.groupBy("meter_id").agg(
        count("*").alias("readings"),
        F.min("read_at").alias("first_at"),
        F.max("read_at").alias("last_at"),
        avg(POWER).alias("avg_power"),
        F.min(POWER).alias("min_power"),
        F.max(POWER).alias("max_power"),
        stddev_samp(POWER).alias("stddev_power"),
        F.min(power_desc_key)["read_at"].alias("max_at"),
        avg(when(is_peak, col(POWER))).alias("peak_avg_power"),
        avg(when(~is_peak, col(POWER))).alias("off_peak_avg_power"),
    )


def compute_daily_energy(
    readings: DataFrame, meters: DataFrame, blocks: Blocks = WHOLE_DAYS
) -> DataFrame:
    """Compute energy in kilowatt-hours per meter and day.

    A reading's duration is the time to the next one, capped at its meter's interval, so gaps add
    no energy. All of its energy is attributed to the day and hour in which it was taken.
    """
    intervals = meters.select("meter_id", "interval_seconds")
    energy = col(POWER) * col("seconds") / SECONDS_PER_HOUR
    return (
        with_neighbours(readings, blocks, per_meter=intervals, also_used=[POWER])
        .withColumn(
            "seconds", least(seconds_between("read_at", "after_at"), planned_interval())
        )
        .groupBy("meter_id", "reading_day")
        .agg(
            count("*").alias("readings"),
            F.sum("seconds").alias("covered_seconds"),
            F.sum(energy).alias("energy_kwh"),
            F.sum(when(in_peak(hour("read_at")), energy).otherwise(0.0)).alias(
                "peak_kwh"
            ),
        )
    )


def find_overload_episodes(
    readings: DataFrame,
    meters: DataFrame,
    blocks: Blocks = WHOLE_DAYS,
    max_gap: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Find runs of consecutive readings above a household's contracted power limit."""
    is_overload = col(POWER) > col("contract_kw")
    episodes = find_runs(
        readings, is_overload, max_gap, col("state"), blocks, get_power_limits(meters)
    )
    return episodes.select(
        "meter_id", "start_at", "end_at", "readings", "avg_power", "max_power"
    )


def summarise_supply_by_month(readings: DataFrame) -> DataFrame:
    """Compute voltage range and excursions, maximum current and power factor per meter and month."""
    voltage = finite_or_null("voltage")
    has_valid_load = (col(POWER) > 0) & is_finite("global_reactive_power")
    active = F.sum(when(has_valid_load, col(POWER)))
    reactive = F.sum(when(has_valid_load, col("global_reactive_power")))
    return readings.groupBy("meter_id", "year", "month").agg(
        count(voltage).alias("voltage_readings"),
        F.min(voltage).alias("min_voltage"),
        avg(voltage).alias("avg_voltage"),
        F.max(voltage).alias("max_voltage"),
        count_if(voltage < LOW_VOLTAGE).alias("low_readings"),
        count_if(voltage > HIGH_VOLTAGE).alias("high_readings"),
        F.max(finite_or_null("global_intensity")).alias("max_intensity"),
        (active / hypot(active, reactive)).alias("power_factor"),
    )


def compute_circuit_energy_by_hour(raw: DataFrame) -> DataFrame:
    """Compute the energy of the kitchen (1), laundry (2) and heating (3) circuits by hour of day."""
    lines = clean_numeric_columns(raw, [POWER, *SUB_METERS]).withColumn(
        "hour", hour("date_time")
    )
    energy = {
        name: coalesce(F.sum(name), lit(0.0)) / WATT_HOURS_PER_KWH
        for name in SUB_METERS
    }
    circuits = [
        struct(
            lit(circuit).alias("circuit"),
            count(name).alias("readings"),
            energy[name].alias("energy_kwh"),
            try_divide(energy[name], sum(energy.values())).alias("share"),
        )
        for circuit, name in enumerate(SUB_METERS, start=1)
    ]
    hourly_totals = lines.groupBy("hour").agg(array(*circuits).alias("circuits"))
    return hourly_totals.select("hour", inline("circuits"))
