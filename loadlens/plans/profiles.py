"""Jobs that aggregate consumption by calendar dimensions across all households.

Unless noted otherwise, each job uses every usable row of the feed, including duplicates, and its
means are unweighted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from loadlens.columns import MEASURES, POWER
from loadlens.operators import distribution, profiles
from loadlens.operators.features import with_calendar
from loadlens.operators.sampling import sample_readings
from loadlens.operators.tasks import coalesce_partitions
from loadlens.plans.inputs import (
    load_unique_readings_by_id,
    load_unique_readings_by_time,
    load_readings_with_duplicates,
)
from loadlens.sources.tables import read_table


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean power by hour of the day.

    This is the daily load curve, which shows when demand peaks. Returns one row per hour that has
    readings, sorted by hour, with its reading count.
    """
    return profiles.by_hour(load_readings_with_duplicates(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean power by day of the week.

    This shows how weekends differ from working days. Rows are sorted from Sunday (1) to Saturday
    (7) and include the day name and reading count.
    """
    return profiles.by_weekday(load_readings_with_duplicates(spark, data_dir))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean power by month of the year, across all years.

    This shows the heating season. Rows are sorted by month and include the month name and reading
    count.
    """
    return profiles.by_month(load_readings_with_duplicates(spark, data_dir))


def peak_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean power and record counts for peak and off-peak hours.

    This is the comparison behind a time-of-use tariff. ``records`` counts all rows with a
    timestamp; ``readings`` counts the subset with finite power, over which the mean is computed.
    """
    timestamped_df = read_table(spark, data_dir, "meter_feed").filter(
        isnotnull("read_at")
    )
    return profiles.by_peak_period(with_calendar(timestamped_df))


def season_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's mean power and percentage share.

    The share is relative to the sum of the seasonal means, so it is not inflated for seasons with
    more readings. It is null if the means sum to zero.
    """
    return profiles.by_season(load_readings_with_duplicates(spark, data_dir))


def hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean power by hour and weekday.

    This shows patterns that the hourly and weekday profiles average out, such as later mornings at
    weekends. Returns one row per hour and one column per day, ``sun`` to ``sat``; cells without
    readings are null.
    """
    return profiles.pivot_hour_by_weekday(
        load_readings_with_duplicates(spark, data_dir)
    )


def headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs: count, total, mean, min, max and standard deviation of power.

    Always returns one row. For empty input, the count and totals are 0 and the other columns are
    null. Uses the sample standard deviation, and also reports the total in thousands.
    """
    return profiles.headline(load_readings_with_duplicates(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate power into a cube by year, season and peak period, with all subtotals.

    Reports can drill down from the grand total without rescanning the feed. Readings are
    deduplicated by id. Rolled-up dimensions are labelled ``All``.
    """
    return profiles.build_calendar_cube(load_unique_readings_by_id(spark, data_dir))


def year_over_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly mean power month over month and year over year.

    The year-over-year comparison separates changes in consumption from seasonality. Readings are
    deduplicated by id, and ``meters`` is the number of households contributing to each mean. A
    comparison is null if the earlier month has no readings.
    """
    return profiles.compute_monthly_trend(load_unique_readings_by_id(spark, data_dir))


def power_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of power over all readings, with 50 equal-width bins.

    The bins span the minimum to the maximum power, so the chart covers every reading at any data
    volume. Returns the edges and count of each non-empty bin.
    """
    return distribution.compute_histogram(
        load_readings_with_duplicates(spark, data_dir)
    )


def distribution_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic uniform sample of 5,000 power values for plotting individual points.

    Reading ids are sampled with equal probability and without replacement, and reruns return the
    same sample. ``position`` is the row number when ordered by id.
    """
    sample = sample_readings(read_table(spark, data_dir, "meter_feed"))
    return sample.select("position", "reading_id", POWER)


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per season, the exact power met or exceeded by each percentage of the readings.

    Planners use this curve to see what fraction of the time a given load must be served. Each
    season has 100 rows, from the top 1% threshold down to the minimum power. Readings are
    deduplicated by meter and timestamp, and values are not interpolated.
    """
    return distribution.compute_duration_curve(
        load_unique_readings_by_time(spark, data_dir), "season"
    )


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and approximate quartiles per measure.

    Intended for initial data profiling, so rows without a timestamp are included. Each measure is
    summarised over its own finite values. Quartiles are observed values with a relative rank error
    of at most 0.0001; all other statistics are exact.
    """
    return distribution.summarise(read_table(spark, data_dir, "meter_feed"), MEASURES)


def approx_hourly_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of power by season and hour of the day.

    The bands show how much households vary around the daily load curve. Percentiles are observed
    values from the group, with a relative rank error of at most 0.001.
    """
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    readings = coalesce_partitions(load_readings_with_duplicates(spark, data_dir))
    return distribution.compute_power_quantiles(
        readings, ["season", "hour"], percentiles
    )


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many meters reported, and in how many hours, per month, year and overall.

    This tracks the feed's coverage of the meter fleet without the shuffle that exact distinct
    counts need. ``period`` is a month (``2023-04``), a year or ``All``. The estimates have a
    standard error of 0.8%; ``readings`` is exact.
    """
    return distribution.estimate_active_meters(
        load_readings_with_duplicates(spark, data_dir)
    )
