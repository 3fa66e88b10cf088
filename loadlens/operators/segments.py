"""Reports on household segments, by district and by dwelling type.

``readings`` has one row per meter and timestamp, with calendar features. It is aggregated per meter
before the register is joined, to avoid skew from high-volume meters and large districts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    isnotnull,
    month,
    row_number,
    struct,
    when,
    year,
)

from loadlens.functions.calendar import is_weekend
from loadlens.operators.profiles import compute_profile
from loadlens.operators.readings import compute_hourly_loads
from loadlens.operators.register import with_category

# Values are rounded before ranking, so that floating-point summation order cannot break a tie.
RANKING_DECIMALS = 6


def compute_dwelling_curves(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute weekday and weekend load curves per dwelling type, weighting households equally."""
    flagged = readings.withColumn("is_weekend", is_weekend("day_of_week"))
    return (
        with_category(
            compute_profile(flagged, "meter_id", "is_weekend", "hour"),
            meters,
            "dwelling",
        )
        .groupBy("dwelling", "is_weekend", "hour")
        .agg(F.count("*").alias("meters"), avg("avg_power").alias("avg_power"))
    )


def rank_top_peak_households(
    readings: DataFrame, meters: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` households of each district by mean peak-hour power.

    Spark applies the limit within each task before the shuffle, and again after it.
    """
    peak_means = compute_profile(readings.filter(col("is_peak_hour") == 1), "meter_id")
    district_window = Window.partitionBy("district").orderBy(
        F.round("avg_power", RANKING_DECIMALS).desc(), "meter_id"
    )
    return (
        with_category(peak_means, meters, "district")
        .withColumn("position", row_number().over(district_window))
        .filter(col("position") <= count)
        .select("district", "position", "meter_id", "readings", "avg_power")
    )


def compute_district_peaks(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute the peak demand hour and the sum of individual meter peaks per district and month."""
    keys = ["district", "year", "month"]
    loads = with_category(
        compute_hourly_loads(readings), meters, "district"
    ).withColumns({"year": year("hour_start"), "month": month("hour_start")})
    hour_and_meter_stats = loads.groupingSets(
        [[*keys, "hour_start"], [*keys, "meter_id"]], *keys, "hour_start", "meter_id"
    ).agg(
        F.sum("load_kw").alias("demand_kw"),
        F.count("*").alias("meters"),
        F.max("load_kw").alias("own_peak_kw"),
    )
    is_hourly_row = isnotnull("hour_start")
    peak_sort_key = struct(
        (-F.round("demand_kw", RANKING_DECIMALS)).alias("negated"),
        col("hour_start").alias("peak_at"),
        "demand_kw",
        "meters",
    )
    return (
        hour_and_meter_stats.groupBy(*keys)
        .agg(
            F.min(when(is_hourly_row, peak_sort_key)).alias("peak"),
            F.sum(when(~is_hourly_row, col("own_peak_kw"))).alias("sum_of_peaks_kw"),
        )
        .select(
            *keys, "peak.peak_at", "peak.demand_kw", "peak.meters", "sum_of_peaks_kw"
        )
    )
