"""Analytics jobs by household, district and dwelling type.

Unless noted otherwise, jobs use valid readings deduplicated by meter and timestamp. A district or
dwelling type missing from the meter register defaults to ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.operators import households, segments
from loadlens.operators.distribution import compute_power_quantiles
from loadlens.operators.timeline import with_trailing_day_mean
from loadlens.plans.inputs import (
    plan_feed_blocks,
    load_unique_readings_by_time,
    load_readings_with_duplicates,
)
from loadlens.sources.tables import read_table


def _load_readings_and_meters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_unique_readings_by_time(spark, data_dir), read_table(
        spark, data_dir, "meters"
    )


def meter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per household, including peak versus off-peak power.

    Returns the dashboard statistics as one row per meter: the reading count and time range, the
    mean, min, max and standard deviation of power, the earliest timestamp of maximum power, and the
    peak and off-peak means.
    """
    return households.summarise_households(
        load_unique_readings_by_time(spark, data_dir)
    )


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and peak-hour energy in kWh per meter and day.

    Meters report power, but bills and savings are based on energy. A reading's duration is the time
    to the next reading, capped at the meter's interval (60 seconds if missing from the register), so
    gaps add no energy. ``covered_seconds`` reports how much of the day the readings cover.
    """
    readings, meters = _load_readings_and_meters(spark, data_dir)
    return households.compute_daily_energy(
        readings, meters, plan_feed_blocks(spark, data_dir)
    )


def rolling_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its meter's trailing 24-hour mean power.

    Averaging over a full day smooths out the daily cycle to show the trend. The window is time-based,
    regardless of the meter's interval, and excludes a reading exactly 24 hours earlier.
    """
    return with_trailing_day_mean(
        load_unique_readings_by_time(spark, data_dir), plan_feed_blocks(spark, data_dir)
    )


def high_load_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods in which a household exceeded its contracted power limit.

    Long or frequent episodes indicate that the limit is too low for the household. An episode ends
    at a reading within the limit or at a gap of over an hour, and is returned with its start, end,
    reading count, and mean and maximum power. Meters without a limit have no episodes.
    """
    readings, meters = _load_readings_and_meters(spark, data_dir)
    return households.find_overload_episodes(
        readings, meters, plan_feed_blocks(spark, data_dir)
    )


def approx_base_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate base load (10th percentile) and high load (99th) per household and year.

    Unlike the minimum and maximum, these percentiles are robust to a single faulty value. All valid
    rows are used, including duplicates. The rank error is at most 0.1% of the meter's reading
    count.
    """
    quantiles = {"base_kw": 0.1, "high_kw": 0.99}
    return compute_power_quantiles(
        load_readings_with_duplicates(spark, data_dir), ["meter_id", "year"], quantiles
    )


def supply_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute voltage range and excursions, maximum current and power factor per meter and month.

    These help locate weak spots in the grid. An excursion is a voltage below 207 V or above 253 V.
    The power factor is derived from active and reactive power summed over readings with positive
    active power.
    """
    return households.summarise_supply_by_month(
        load_unique_readings_by_time(spark, data_dir)
    )


def sub_meter_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the energy and share of each of the three sub-metered circuits by hour of day.

    This shows whether the kitchen (1), laundry (2) or heating (3) drives a peak. Sub-meter values
    exist only in the raw lines, so the job cleans and uses those. An unparseable value for one
    circuit does not exclude the other two.
    """
    return households.compute_circuit_energy_by_hour(
        read_table(spark, data_dir, "raw_readings", small_tasks=True)
    )


def dwelling_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical weekday and weekend load curves for each dwelling type.

    A curve can be used to estimate the load of an unmetered household of that type. It averages the
    per-household hourly means, so households have equal weight regardless of reporting frequency.
    """
    return segments.compute_dwelling_curves(*_load_readings_and_meters(spark, data_dir))


def top_peak_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten households in each district by mean peak-hour power.

    These households have the most load to shift, so they are the first candidates for load-shifting
    offers. Ties are broken by the lowest meter id.
    """
    return segments.rank_top_peak_households(
        *_load_readings_and_meters(spark, data_dir)
    )


def district_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour of highest combined demand per district and month.

    Demand is the sum of the households' mean power in one clock hour, which the district's lines
    must carry. ``sum_of_peaks_kw`` sums each household's own highest hourly load in the month (the
    non-coincident peak), showing the capacity saved because households peak at different times.
    """
    return segments.compute_district_peaks(*_load_readings_and_meters(spark, data_dir))
