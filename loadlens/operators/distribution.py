"""Value distributions: histograms, exact order statistics and mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    format_string,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loadlens.columns import POWER
from loadlens.functions import ColumnOrName
from loadlens.functions.calendar import ALL
from loadlens.functions.clock import hour_start
from loadlens.functions.numbers import finite_or_null, integer_divide
from loadlens.operators.tasks import coalesce_partitions
from loadlens.sources.folders import checkpoint

HISTOGRAM_BINS = 50
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A quantile sketch has a relative rank error of at most 1 / accuracy.
SUMMARY_ACCURACY = 10_000
GROUP_ACCURACY = 1_000

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def compute_histogram(
    readings: DataFrame,
    bins: int = HISTOGRAM_BINS,
    value_col: str = POWER,
    extremes: DataFrame | None = None,
) -> DataFrame:
    """Count readings in equal-width bins from the minimum to the maximum. Empty bins are omitted.

    Args:
        extremes: A small DataFrame containing the minimum and maximum values, which saves a scan.
    """
    scale = (
        (readings if extremes is None else extremes)
        .agg(
            struct(
                F.min(value_col).alias("low"),
                ((F.max(value_col) - F.min(value_col)) / bins).alias("width"),
            )
        )
        .scalar()
    )
    low, width = scale["low"], scale["width"]
    bin_index = coalesce(floor(try_divide(col(value_col) - low, width)), lit(0))
    return (
        readings.select(least(bin_index, lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(count("*").alias("readings"))
        .select(
            "bin",
            (low + col("bin") * width).alias("bin_start"),
            (low + (col("bin") + 1) * width).alias("bin_end"),
            "readings",
        )
    )


def _approx_quantiles(
    value: ColumnOrName, probabilities: Mapping[str, float], accuracy: int
) -> list[Column]:
    quantiles = percentile_approx(value, list(probabilities.values()), accuracy)
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def summarise(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute count, mean, stddev, min, max and approximate quartiles of each measure's finite values."""

    def build_summary(measure: str) -> Column:
        value = finite_or_null(measure)
        return struct(
            lit(measure).alias("measure"),
            count(value).alias("readings"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("stddev"),
            F.min(value).alias("min_value"),
            *_approx_quantiles(value, QUARTILES, SUMMARY_ACCURACY),
            F.max(value).alias("max_value"),
        )

    summaries = array(*map(build_summary, measures)).alias("measures")
    return coalesce_partitions(df).agg(summaries).select(inline("measures"))


def compute_power_quantiles(
    readings: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute approximate power quantiles per group, one column per entry of ``probabilities``.

    Each task shuffles one sketch per group, so large groups do not cause skew.
    """
    return readings.groupBy(*keys).agg(
        count("*").alias("readings"),
        *_approx_quantiles(POWER, probabilities, GROUP_ACCURACY),
    )


def compute_duration_curve(readings: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact power that 1%, 2% ... 100% of each group's readings meet or exceed.

    To avoid sorting a whole group in one task, readings are counted per power level and the levels
    are range-partitioned. A level's rank is its partition's offset plus its rank in that partition.
    """
    # Range boundaries come from sampling, so checkpoint to give both branches the same partitions.
    level_counts = checkpoint(
        readings.groupBy(group_col, col(POWER).alias("power_kw"))
        .agg(count("*").alias("at_level"))
        .repartitionByRange(group_col, desc("power_kw"))
        .withColumn("slice", spark_partition_id())
    )
    group_window = Window.partitionBy(group_col)
    rank_offset = F.sum("in_slice").over(group_window.orderBy("slice")) - col(
        "in_slice"
    )
    partition_offsets = (
        level_counts.groupBy(group_col, "slice")
        .agg(F.sum("at_level").alias("in_slice"))
        .withColumns(
            {"above": rank_offset, "readings": F.sum("in_slice").over(group_window)}
        )
    )
    partition_window = Window.partitionBy(group_col, "slice").orderBy(desc("power_kw"))
    first_percent = (
        integer_divide(100 * (col("rank") - col("at_level")), "readings") + 1
    )
    last_percent = integer_divide(100 * col("rank"), "readings")
    percents = when(
        first_percent <= last_percent,
        sequence(first_percent.cast("int"), last_percent.cast("int")),
    )
    return (
        level_counts.join(partition_offsets, [group_col, "slice"])
        .withColumn("rank", col("above") + F.sum("at_level").over(partition_window))
        .select(
            group_col,
            explode(percents).alias("percent_of_readings"),
            "readings",
            "power_kw",
        )
    )


def estimate_active_meters(readings: DataFrame) -> DataFrame:
    """Estimate distinct meters and meter-hours per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall totals.
    """
    period = (
        when(grouping("year") == 1, ALL)
        .when(grouping("month") == 1, format_string("%04d", "year"))
        .otherwise(format_string("%04d-%02d", "year", "month"))
    )
    return (
        coalesce_partitions(readings)
        .withColumn("meter_hour", xxhash64("meter_id", hour_start("read_at")))
        .groupBy("year", "month")
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg("meter_id", SKETCH_BITS).alias("meters"),
            hll_sketch_agg("meter_hour", SKETCH_BITS).alias("meter_hours"),
        )
        .rollup("year", "month")
        .agg(
            period.alias("period"),
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("meters")).alias("meters"),
            hll_sketch_estimate(hll_union_agg("meter_hours")).alias("meter_hours"),
        )
        .drop("year", "month")
    )
