"""Data quality jobs for the raw readings and the meter feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from loadlens.columns import FEATURES, MEASURES, POWER
from loadlens.operators import cleaning, quality, repairs
from loadlens.operators.features import with_calendar
from loadlens.operators.validation import count_nulls, format_preview
from loadlens.plans.inputs import plan_feed_blocks, load_unique_readings_by_time
from loadlens.sources.outputs import OutputPaths
from loadlens.sources.sinks import write_parquet
from loadlens.sources.tables import read_table_with_inferred_schema, read_table

log = logging.getLogger(__name__)


def run_smoke_check(raw_df: DataFrame) -> DataFrame:
    """Clean raw readings, log the resulting columns and ten rows, and count the remaining nulls."""
    log.info("Processed columns: %s", ", ".join(cleaning.processed(raw_df).columns))
    readings = with_calendar(
        cleaning.clean_numeric_columns(raw_df, MEASURES), "date_time"
    )
    null_counts, preview_df = count_nulls(readings, "line_id", [*FEATURES, *MEASURES])
    if preview_df.isEmpty():
        log.warning("Cleaning leaves no rows, so there would be nothing to train on")
    else:
        log.info("First rows:\n%s", format_preview(preview_df.select(*FEATURES, POWER)))
    return null_counts


def data_smoke_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and null counts after cleaning, without modifying any stored table or model.

    Run this before training. It logs the processed columns and ten rows, and returns a row for each
    of the five features and four measures. Features and power must have no nulls.
    """
    return run_smoke_check(
        read_table_with_inferred_schema(
            spark, data_dir, "raw_readings", small_tasks=True
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, placeholder (``?``), invalid and valid values for each logger field.

    This shows which fields the loggers get wrong, and how. All lines are included and each field is
    validated independently against the cleaning rules, so its five counts sum to the line count.
    """
    return quality.profile_columns(read_table(spark, data_dir, "raw_readings"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines rejected by each cleaning stage, by arrival month.

    A spike in a stage's count shows when a fault began. Each line is attributed to the first stage
    that rejects it, so the four stage counts and the clean row count sum to the raw row count.
    """
    return cleaning.audit_by_month(
        read_table(spark, data_dir, "raw_readings", small_tasks=True)
    )


def quarantine_raw_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected lines with all their fields and a reason, for repair and replay.

    Together with the processed table, ``rejected_lines`` accounts for every line received. Each
    duplicate references the line that was retained. The result contains the raw values of the
    validated fields.
    """
    outputs = OutputPaths.of(spark, "quarantine_raw_readings", out_dir)
    rejected_df = cleaning.rejected_lines(
        read_table_with_inferred_schema(
            spark, data_dir, "raw_readings", small_tasks=True
        )
    )
    stored_df = write_parquet(rejected_df, outputs.path("rejected_lines"))
    return stored_df.select(
        "line_id", *cleaning.LINE_KEY, POWER, "reason", "duplicate_of"
    )


def repair_raw_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover readings that cleaning rejects only because of their formatting.

    Only unambiguous cases are repaired: a decimal comma, a ``kW`` suffix, a year-first date, a
    single-digit hour and padding around the date or time. Writes one row per meter and timestamp to
    ``repaired_readings``, excluding keys that already have a valid line.
    """
    outputs = OutputPaths.of(spark, "repair_raw_readings", out_dir)
    recovered_df = repairs.recover_readings(
        read_table(spark, data_dir, "raw_readings", small_tasks=True)
    )
    return write_parquet(recovered_df, outputs.path("repaired_readings"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings, regardless of date format, and flag conflicting values.

    Cleaning keeps the first duplicate, which matters only if the values differ. Returns each meter
    and timestamp with two or more valid lines, with the number of copies and of date formats, the
    first line id, the min and max power, and a ``conflicting`` flag.
    """
    return quality.find_duplicate_readings(
        read_table(spark, data_dir, "raw_readings", small_tasks=True)
    )


def meter_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw data quality per meter, including non-reporting and unregistered meters.

    This tells field staff which meters to visit. Returns one row per registered or reporting meter,
    with counts of lines, valid lines and distinct timestamps, and the first and last timestamp.
    """
    raw_df = read_table(spark, data_dir, "raw_readings", small_tasks=True)
    return quality.score_meter_quality(raw_df, read_table(spark, data_dir, "meters"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival delays and redeliveries by month.

    This shows how long to wait for late data before finalising a result. Readings are bucketed by
    delay: ``early``, under a ``minute``, ``hour`` or ``day``, ``later``, or ``no_time``. Returns
    reading, redelivery and meter counts and the maximum delay per arrival month and bucket.
    """
    return quality.summarise_arrival_delays(read_table(spark, data_dir, "meter_feed"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each meter's time series of usable readings.

    Totals that span a gap are understated. A gap occurs when two consecutive readings are further
    apart than the meter's reporting interval (60 seconds if none is registered). Returns each gap
    with its duration and the number of missed readings.
    """
    meters = read_table(spark, data_dir, "meters")
    return quality.find_gaps(
        load_unique_readings_by_time(spark, data_dir),
        meters,
        plan_feed_blocks(spark, data_dir),
    )


def fill_missing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing power values from a meter's previous and next readings.

    Intended for consumers that need a continuous series. Returns one row per meter and timestamp
    reported without usable power, with the timestamps of the adjacent readings. Power is linearly
    interpolated if those are at most six hours apart, and is null otherwise.
    """
    feed = read_table(spark, data_dir, "meter_feed", small_tasks=True)
    return quality.interpolate_missing_power(feed, plan_feed_blocks(spark, data_dir))


def unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers more than three standard deviations from their meter's peak or off-peak mean.

    A per-household baseline detects surges that a fixed threshold would miss in a small flat.
    Groups with fewer than 20 readings are skipped. Returns each outlier with the baseline mean
    power and its z-score.
    """
    return quality.outliers(
        load_unique_readings_by_time(spark, data_dir), plan_feed_blocks(spark, data_dir)
    )


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive readings with identical power from one meter.

    Real consumption is never constant to the watt, but such values pass cleaning. A gap of more
    than two hours ends a run. Returns each run with its start time, end time, reading count and
    power.
    """
    return quality.find_stuck_runs(
        load_unique_readings_by_time(spark, data_dir), plan_feed_blocks(spark, data_dir)
    )
