"""Average power by calendar key, for the dashboard's charts and cards.

The input has power and the columns of `loadlens.operators.features.with_calendar`. Calendar keys
have low cardinality, so results are small and each task shuffles only a few partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    map_from_arrays,
    stddev_samp,
    try_divide,
    when,
)

from loadlens.columns import POWER
from loadlens.functions import calendar, statistics
from loadlens.functions.numbers import finite_or_null
from loadlens.operators.moments import mean_of

MONTHS_PER_YEAR = len(calendar.MONTH_NAMES)


def compute_profile(readings: DataFrame, *keys: str, power: str = POWER) -> DataFrame:
    """Compute the reading count and mean ``power``, grouped by ``keys``."""
    return readings.groupBy(*keys).agg(
        count(power).alias("readings"), avg(power).alias("avg_power")
    )


def by_hour(readings: DataFrame) -> DataFrame:
    """Compute the load profile by hour of day."""
    return compute_profile(readings, "hour").orderBy("hour")


def by_weekday(readings: DataFrame) -> DataFrame:
    """Compute the load profile by weekday, with day names, starting on Sunday."""
    day_name = calendar.day_name("day_of_week").alias("day_name")
    profile = compute_profile(readings, "day_of_week")
    return profile.select("day_of_week", day_name, "readings", "avg_power").orderBy(
        "day_of_week"
    )


def by_month(readings: DataFrame) -> DataFrame:
    """Compute the load profile by month of year, with month names."""
    month_name = calendar.month_name("month").alias("month_name")
    profile = compute_profile(readings, "month")
    return profile.select("month", month_name, "readings", "avg_power").orderBy("month")


def by_peak_period(df: DataFrame) -> DataFrame:
    """Compare peak and off-peak: total ``records``, ``readings`` with finite power, and their mean."""
    power = finite_or_null(POWER)
    return (
        df.groupBy("is_peak_hour")
        .agg(
            calendar.period_name("is_peak_hour").alias("period"),
            count("*").alias("records"),
            count(power).alias("readings"),
            avg(power).alias("avg_power"),
        )
        .orderBy("is_peak_hour")
    )


def build_charts_from_cells(cells: DataFrame) -> dict[str, DataFrame]:
    """Derive the `by_hour` and `by_peak_period` results from the cell moments of valid readings."""
    reading_count = F.sum("readings")
    total_power = F.sum(col("readings") * col(mean_of(POWER)))
    aggregates = [
        reading_count.alias("readings"),
        (total_power / reading_count).alias("avg_power"),
    ]
    periods = cells.groupBy("is_peak_hour").agg(
        calendar.period_name("is_peak_hour").alias("period"),
        reading_count.alias("records"),
        *aggregates,
    )
    return {
        "hourly": cells.groupBy("hour").agg(*aggregates).orderBy("hour"),
        "peak": periods.orderBy("is_peak_hour"),
    }


def by_season(readings: DataFrame) -> DataFrame:
    """Compute each season's mean power and its percentage of the sum of the (at most four) means."""
    return _with_season_shares(compute_profile(readings, "season"))


def _with_season_shares(seasons: DataFrame) -> DataFrame:
    sum_of_means = F.sum("avg_power").over(Window.partitionBy())
    share = try_divide(100 * col("avg_power"), sum_of_means)
    return seasons.withColumn("share_percent", share).orderBy(
        calendar.season_sort_key("season")
    )


def pivot_hour_by_weekday(readings: DataFrame) -> DataFrame:
    """Pivot mean power into one row per hour and one column per weekday, ``sun`` to ``sat``."""
    weekday_means = [
        avg(when(col("day_of_week") == day_of_week, col(POWER))).alias(name.lower())
        for day_of_week, name in enumerate(calendar.DAY_NAMES, start=1)
    ]
    return readings.groupBy("hour").agg(*weekday_means).orderBy("hour")


def headline(readings: DataFrame) -> DataFrame:
    """Return one row with the count, total, mean, min, max and sample standard deviation of power."""
    total = coalesce(F.sum(POWER), lit(0.0))
    return readings.agg(
        count("*").alias("total_records"),
        total.alias("total_power"),
        (total / 1000).alias("total_power_thousands"),
        avg(POWER).alias("avg_power"),
        F.min(POWER).alias("min_power"),
        F.max(POWER).alias("max_power"),
        stddev_samp(POWER).alias("stddev_power"),
    )


def aggregate_panel_cells(readings: DataFrame) -> DataFrame:
    """Pre-aggregate power by hour, weekday and month into at most 2,016 rows, the input to `panels`."""
    return readings.groupBy("hour", "day_of_week", "month").agg(
        *statistics.power_summary(POWER)
    )


def panels(cells: DataFrame) -> DataFrame:
    """Roll up `aggregate_panel_cells` output into the dashboard's calendar panels and grand total."""
    labels = {
        "hour": col("hour").cast("string"),
        "weekday": calendar.day_name("day_of_week"),
        "month": calendar.month_name("month"),
        "period": calendar.period_name(calendar.in_peak("hour").cast("int")),
        "season": calendar.season_name("month"),
        "total": lit(calendar.ALL),
    }
    label_by_panel = map_from_arrays(lit(list(labels)), array(*labels.values()))
    sum_of_squares = F.sum(statistics.sum_squared_deviations("label_mean"))
    return (
        cells.select("*", explode(label_by_panel).alias("panel", "label"))
        .withColumn(
            "label_mean", statistics.pooled_mean(Window.partitionBy("panel", "label"))
        )
        .groupBy("panel", "label")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("total_power").alias("total_power"),
            first("label_mean").alias("avg_power"),
            F.min("min_power").alias("min_power"),
            F.max("max_power").alias("max_power"),
            statistics.sample_stddev(sum_of_squares, F.sum("readings")).alias(
                "stddev_power"
            ),
        )
    )


def cards(all_panels: DataFrame) -> DataFrame:
    """Derive the `headline` statistics from `panels` output without rescanning the readings."""
    total = coalesce(F.sum("total_power"), lit(0.0))
    passthrough_cols = ("avg_power", "min_power", "max_power", "stddev_power")
    return all_panels.filter(col("panel") == "total").agg(
        coalesce(F.sum("readings"), lit(0)).alias("total_records"),
        total.alias("total_power"),
        (total / 1000).alias("total_power_thousands"),
        *(first(name).alias(name) for name in passthrough_cols),
    )


def build_season_pie(all_panels: DataFrame) -> DataFrame:
    """Derive the `by_season` result from `panels` output without rescanning the readings."""
    seasons = all_panels.filter(col("panel") == "season").withColumnRenamed(
        "label", "season"
    )
    return _with_season_shares(seasons.select("season", "readings", "avg_power"))


def build_calendar_cube(readings: DataFrame) -> DataFrame:
    """Build a cube of totals by year, season and peak period, with subtotals labelled ``All``.

    The cube expands each input row into eight, so the readings are pre-aggregated at the finest grain.
    """
    dimensions = ("year_label", "season", "period")
    return (
        readings.groupBy("year", "season", "is_peak_hour")
        .agg(*statistics.power_totals(POWER))
        .withColumn("year_label", col("year").cast("string"))
        .withColumn("period", calendar.period_name("is_peak_hour"))
        .cube(*dimensions)
        .agg(*statistics.merge_power_totals())
        .fillna(calendar.ALL, subset=list(dimensions))
    )


def compute_monthly_trend(readings: DataFrame) -> DataFrame:
    """Compare each month's mean power with the means exactly one and twelve calendar months earlier."""
    monthly_stats = (
        readings.groupBy("year", "month", "meter_id")
        .agg(*statistics.power_totals(POWER))
        .groupBy("year", "month")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("meters"),
            (F.sum("total_power") / F.sum("readings")).alias("avg_power"),
        )
    )
    # An unpartitioned window is safe here because there are only twelve rows per year.
    month_window = Window.orderBy(col("year") * MONTHS_PER_YEAR + col("month"))

    def lag_avg_power(months: int) -> Column:
        return first("avg_power").over(month_window.rangeBetween(-months, -months))

    return monthly_stats.withColumns(
        {
            "prior_month_avg": lag_avg_power(1),
            "prior_year_avg": lag_avg_power(MONTHS_PER_YEAR),
        }
    ).withColumn("year_ratio", try_divide("avg_power", "prior_year_avg"))
