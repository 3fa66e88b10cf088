"""Data quality reports for raw lines and the feed, and interpolation of missing values."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    instr,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    trim,
    try_divide,
    when,
)

from loadlens.columns import HEADER_TO_COLUMN, POWER
from loadlens.functions import parsing, statistics
from loadlens.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    month_start,
    seconds_between,
)
from loadlens.functions.numbers import is_finite, integer_divide
from loadlens.operators.blocks import WHOLE_DAYS, Blocks
from loadlens.operators.cleaning import filter_valid_lines, with_date_time, with_numbers
from loadlens.operators.readings import READING_KEY
from loadlens.operators.register import planned_interval
from loadlens.operators.timeline import find_runs, with_neighbours
from loadlens.sources.tables import create_local_dataframe

# Arrival delay bands and their exclusive upper bounds, in seconds.
DELAY_BANDS = {"early": 0, "minute": 60, "hour": 3600, "day": 86400}


def profile_columns(raw: DataFrame) -> DataFrame:
    """Count the null, blank, marked-missing, invalid and valid values of each logger field.

    Fields have only a few thousand distinct values, so rows are grouped by value first and each
    value is validated once.
    """
    fields = list(HEADER_TO_COLUMN.values())
    zero_counts = create_local_dataframe(
        raw.sparkSession,
        [{"column_name": name, "rows": 0} for name in fields],
        "column_name string, text string, rows bigint",
    )
    is_valid = (
        when(
            col("column_name") == "reading_date", parsing.parse_date("text").isNotNull()
        )
        .when(col("column_name") == "reading_time", parsing.is_valid_time("text"))
        .otherwise(parsing.parse_number("text").isNotNull())
    )
    metric_conditions = {
        "null_rows": isnull("text"),
        "blank_rows": trim("text") == "",
        "marker_rows": trim("text") == parsing.MISSING_MARKER,
        "invalid_rows": ~parsing.is_missing("text") & ~is_valid,
        "valid_rows": is_valid,
    }
    counts = [
        F.sum(when(condition, col("rows")).otherwise(0)).alias(name)
        for name, condition in metric_conditions.items()
    ]
    return (
        raw.unpivot([], fields, "column_name", "text")
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("rows"))
        .unionByName(zero_counts)
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), *counts)
    )


def find_duplicate_readings(raw: DataFrame) -> DataFrame:
    """Find the timestamps that a meter reported more than once, and flag conflicting values."""
    # A date has at most four formats, identified by the lengths of the day and of the whole string.
    # A bitmask with one bit per format gives the distinct count without an extra shuffle.
    format_bit = length("reading_date") * 2 + instr("reading_date", "/")
    format_mask = bit_or(call_function("shiftleft", lit(1), format_bit))
    return (
        filter_valid_lines(raw)
        .groupBy("meter_id", "date_time")
        .agg(
            F.count("*").alias("copies"),
            bit_count(format_mask).cast("bigint").alias("date_spellings"),
            F.min("line_id").alias("first_line_id"),
            F.min(POWER).alias("min_power"),
            F.max(POWER).alias("max_power"),
            (F.min(POWER) != F.max(POWER)).alias("conflicting"),
        )
        .filter(col("copies") > 1)
    )


def score_meter_quality(raw: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute the share of valid lines per meter, even if it is unregistered or has no lines."""
    valid_at = when(isnotnull(POWER), col("date_time")).alias("valid_at")
    meter_stats = (
        with_date_time(with_numbers(raw, [POWER]))
        .groupBy("meter_id", valid_at)
        .agg(F.count("*").alias("lines"))
        .groupBy("meter_id")
        .agg(
            F.sum("lines").alias("raw_rows"),
            F.sum(when(isnotnull("valid_at"), col("lines"))).alias("valid_rows"),
            F.count("valid_at").alias("distinct_times"),
            F.min("valid_at").alias("first_at"),
            F.max("valid_at").alias("last_at"),
        )
    )
    counts = ["raw_rows", "valid_rows", "distinct_times"]
    valid_share = try_divide("valid_rows", "raw_rows").alias("valid_share")
    return (
        meter_stats.join(
            meters.select("meter_id", lit(True).alias("registered")), "meter_id", "full"
        )
        .fillna({"registered": False} | dict.fromkeys(counts, 0))
        .select("meter_id", "registered", *counts, valid_share, "first_at", "last_at")
    )


def summarise_arrival_delays(feed: DataFrame) -> DataFrame:
    """Count readings, redeliveries and meters per arrival month and delay band."""
    band = when(isnull("delay"), "no_time")
    for name, upper_bound in DELAY_BANDS.items():
        band = band.when(col("delay") < upper_bound, name)
    return (
        feed.groupBy("reading_id", "meter_id", "read_at", "received_at")
        .agg((F.count("*") - 1).alias("redeliveries"))
        .withColumn("delay", seconds_between("read_at", "received_at"))
        .withColumn("band", band.otherwise("later"))
        .groupBy(month_start("received_at").alias("received_month"), "band")
        .agg(
            F.count("*").alias("readings"),
            F.sum("redeliveries").alias("redeliveries"),
            count_distinct("meter_id").alias("meters"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def find_gaps(
    readings: DataFrame, meters: DataFrame, blocks: Blocks = WHOLE_DAYS
) -> DataFrame:
    """Find pairs of consecutive readings that are further apart than their meter's interval."""
    intervals = meters.select("meter_id", "interval_seconds")
    interval_micros = planned_interval() * MICROS_PER_SECOND
    gap_micros = micros_between("read_at", "after_at")
    return (
        with_neighbours(readings, blocks, per_meter=intervals)
        .filter(gap_micros > interval_micros)
        .select(
            "meter_id",
            col("read_at").alias("gap_start"),
            col("after_at").alias("gap_end"),
            (gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
            integer_divide(gap_micros - 1, interval_micros).alias("missed_readings"),
        )
    )


def interpolate_missing_power(
    feed: DataFrame,
    blocks: Blocks = WHOLE_DAYS,
    max_span: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Return the timestamps reported without a usable power, with a linearly interpolated value.

    ``filled_power`` is null unless there are readings on both sides, at most ``max_span`` apart.
    """
    valid_reading_id = when(is_finite(POWER), col("reading_id"))
    deduplicated = (
        feed.filter(isnotnull("read_at"))
        .groupBy(*READING_KEY)
        .agg(min_by(POWER, valid_reading_id).alias("power"))
    )
    span = col("after_at") - col("before_at")
    weight = micros_between("before_at", "read_at") / micros_between(
        "before_at", "after_at"
    )
    interpolated = (
        col("before_power") + (col("after_power") - col("before_power")) * weight
    )
    filled_power = when(span <= lit(max_span), interpolated).alias("filled_power")
    return (
        with_neighbours(deduplicated, blocks, ["power"], eligible=isnotnull("power"))
        .filter(isnull("power"))
        .select(*READING_KEY, "before_at", "after_at", filled_power)
    )


def outliers(
    readings: DataFrame,
    blocks: Blocks = WHOLE_DAYS,
    threshold: float = 3.0,
    min_readings: int = 20,
) -> DataFrame:
    """Return readings whose absolute z-score, per meter and peak period, exceeds ``threshold``.

    Means and standard deviations are pooled from per-block aggregates (see `Blocks`) and joined
    back on the block key to avoid skew. Only blocks whose minimum or maximum is an outlier are
    joined.
    """
    keys = [*blocks.key, "in_peak"]
    bucketed = blocks.assign(readings).withColumn(
        "in_peak", col("is_peak_hour").eqNullSafe(1)
    )
    window = Window.partitionBy("meter_id", "in_peak")
    count = F.sum("readings").over(window)
    has_variance = F.min("min_power").over(window) < F.max("max_power").over(window)
    sum_squares = F.sum(statistics.sum_squared_deviations("usual_power")).over(window)
    stddev = when(
        (count >= min_readings) & has_variance,
        statistics.sample_stddev(sum_squares, count),
    )

    def z_score(column: str) -> Column:
        return try_divide(col(column) - col("usual_power"), col("spread"))

    outlier_blocks = (
        bucketed.groupBy(*keys)
        .agg(*statistics.power_summary(POWER))
        .withColumn("usual_power", statistics.pooled_mean(window))
        .withColumn("spread", stddev)
        .filter(
            (z_score("min_power") < -threshold) | (z_score("max_power") > threshold)
        )
        .select(*keys, "usual_power", "spread")
    )
    return (
        bucketed.join(outlier_blocks, keys)
        .select(*READING_KEY, POWER, "usual_power", z_score(POWER).alias("z_score"))
        .filter(F.abs("z_score") > threshold)
    )


def find_stuck_runs(
    readings: DataFrame,
    blocks: Blocks = WHOLE_DAYS,
    min_readings: int = 6,
    max_gap: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Find runs in which a meter reported the same power at least ``min_readings`` times."""
    runs = find_runs(
        readings, col(POWER), max_gap, col("readings") >= min_readings, blocks
    )
    return runs.select(
        "meter_id", "start_at", "end_at", "readings", col("state").alias("stuck_power")
    )
