"""Table maintenance jobs. Each can be interrupted and rerun with the same output directory.

Merge jobs read their input as a file stream that stops once all available data is processed. Spark
checkpoints the processed files, so a rerun reads only new files, regardless of their event times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, make_date, when

from loadlens.concurrency import run_concurrently
from loadlens.operators import channels, updates
from loadlens.operators.readings import READING_KEY, resample_hourly
from loadlens.plans.inputs import load_unique_readings_by_time
from loadlens.sources.appended import BATCH_COLUMN
from loadlens.sources.folders import checkpoint, scratch_folder
from loadlens.sources.merged import MergedTable, MergeRule, reduce_with
from loadlens.sources.outputs import OutputPaths
from loadlens.sources.sinks import write_parquet
from loadlens.sources.tables import read_table, session_for_tables
from loadlens.streaming.arrivals import DeduplicationLog, read_meter_stream
from loadlens.streaming.runner import SINGLE_BATCH_OPTIONS, StreamJob, merge_batch

_ARRIVAL_YEAR = "arrival_year"


def _with_arrival_year(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_ARRIVAL_YEAR, F.year("received_at"))


def _merge_year_by_year(
    table: MergedTable, run_id: int, changes_df: DataFrame, rule: MergeRule
) -> None:
    """Merge one batch per arrival year, oldest first, skipping batches already committed."""
    for (year,) in sorted(changes_df.select(_ARRIVAL_YEAR).distinct().collect()):
        batch_df = changes_df.filter(col(_ARRIVAL_YEAR) == year).drop(_ARRIVAL_YEAR)
        table.merge(f"{run_id}-{year}", batch_df, rule)


def upsert_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, grain: str = "month"
) -> DataFrame:
    """Upsert raw deliveries into a readings table, keeping the latest version of each reading.

    Loggers resend lines to correct them, so ``delivered_readings`` keeps the last valid line
    received per meter and timestamp, regardless of date formatting. Invalid lines never overwrite a
    reading; they are quarantined in ``invalid_lines`` with the reason. New lines are parsed together,
    then merged and committed one arrival year at a time. Returns the table, partitioned by ``grain``.
    """
    job = StreamJob(spark, "upsert_deliveries", out_dir, SINGLE_BATCH_OPTIONS)
    raw_df = job.read(data_dir, "raw_readings")
    schema = updates.parse_deliveries(raw_df).drop("invalid").schema
    table = MergedTable.by_time(
        spark, job.outputs.path("delivered_readings"), schema, "date_time", grain
    )
    rule = reduce_with(updates.latest_deliveries, "meter_id", "date_time")

    def upsert_batch(batch_df: DataFrame, run_id: int) -> None:
        # Assign invalid lines a null year so they are written to a separate partition.
        arrival_year = when(isnull("invalid"), F.year("received_at"))
        quarantine_path = job.outputs.path("invalid_lines", f"{BATCH_COLUMN}={run_id}")
        with scratch_folder(spark) as staging_dir:
            parsed_df = updates.parse_deliveries(batch_df).withColumn(
                _ARRIVAL_YEAR, arrival_year
            )
            parsed_df = write_parquet(parsed_df, staging_dir, _ARRIVAL_YEAR)
            valid_df = parsed_df.filter(isnotnull(_ARRIVAL_YEAR)).drop("invalid")
            run_concurrently(
                spark,
                lambda: _merge_year_by_year(table, run_id, valid_df, rule),
                lambda: write_parquet(
                    parsed_df.filter(isnull(_ARRIVAL_YEAR)).select("invalid.*"),
                    quarantine_path,
                ),
            )

    job.for_each_batch(raw_df, upsert_batch)
    return table.read()


def apply_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, grain: str = "month"
) -> DataFrame:
    """Store the feed readings and merge in manual replacements and deletions.

    The most recently issued correction per meter and timestamp applies, even if the reading arrives
    later. Results are stored in ``reading_versions``, partitioned by ``grain``. Corrections missing a
    timestamp, a known change type or a required value go to ``unusable_corrections``. Returns the
    non-deleted readings with their ``origin`` (``meter``, ``replaced`` or ``inserted``) and the
    applied correction.
    """
    job = StreamJob(spark, "apply_corrections", out_dir, SINGLE_BATCH_OPTIONS)
    corrections_df = job.read(data_dir, "reading_corrections")
    feed_versions_df = updates.feed_to_versions(job.read(data_dir, "meter_feed"))
    versions_df = feed_versions_df.unionByName(
        updates.corrections_to_versions(corrections_df)
    )
    table = MergedTable.by_time(
        spark,
        job.outputs.path("reading_versions"),
        versions_df.schema,
        "read_at",
        grain,
    )
    rule = reduce_with(updates.latest_versions, *READING_KEY)

    def quarantine_batch(invalid_df: DataFrame, run_id: int) -> None:
        write_parquet(
            invalid_df,
            job.outputs.path("unusable_corrections", f"{BATCH_COLUMN}={run_id}"),
        )

    quarantine_job = StreamJob(
        spark, "quarantine_corrections", job.outputs.root, SINGLE_BATCH_OPTIONS
    )
    run_concurrently(
        spark,
        lambda: job.for_each_batch(
            versions_df,
            lambda batch_df, run_id: merge_batch(table, run_id, batch_df, rule),
        ),
        lambda: quarantine_job.for_each_batch(
            updates.unusable_corrections(corrections_df), quarantine_batch
        ),
    )
    return updates.get_current_readings(table.read())


def refresh_monthly_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly totals by arrival year, rewriting only the affected months.

    Late readings are added to their event-time month, so ``monthly_totals`` always matches a full
    recomputation without reprocessing history. Returns that table: the count, sum, mean and maximum
    of power, and the latest arrival year, per month and peak flag.
    """
    job = StreamJob(spark, "refresh_monthly_totals", out_dir, SINGLE_BATCH_OPTIONS)
    readings = read_meter_stream(job, data_dir).drop("meter_id")
    dedup_log = DeduplicationLog.at(
        spark, job.own_path("counted_readings"), readings.schema
    )
    schema = updates.monthly_totals(readings).schema
    month_start = make_date("year", "month", lit(1))
    table = MergedTable.by_month(
        spark, job.outputs.path("monthly_totals"), schema, month_start
    )

    def merge_totals(batch_df: DataFrame, run_id: int) -> None:
        new_df = _with_arrival_year(dedup_log.take_in(batch_df, run_id))
        totals_df = checkpoint(updates.monthly_totals(new_df, _ARRIVAL_YEAR))
        _merge_year_by_year(
            table, run_id, totals_df, reduce_with(updates.summed_totals)
        )

    job.for_each_batch(readings, merge_totals)
    return table.read()


def hourly_resample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resample mixed-interval readings to one row per meter and hour, and store the result.

    Meters report every 1 to 60 minutes; ``hourly_readings`` makes them comparable at a fraction of
    the size. Each row has the reading count, the mean, min, max, first and last power, and the mean
    voltage. Hours without readings are omitted.
    """
    outputs = OutputPaths.of(spark, "hourly_resample", out_dir)
    hourly_df = resample_hourly(load_unique_readings_by_time(spark, data_dir))
    output_df = hourly_df.withColumn("year", F.year("hour_start"))
    return write_parquet(output_df, outputs.path("hourly_readings"), "year").drop(
        "year"
    )


def consolidate_channels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed, logger lines and uploads into one stored history per meter.

    ``reading_history`` keeps one reading per meter and timestamp, by channel priority: feed, then
    logger, then upload. Within a channel, it keeps the valid reading with the lowest id. Each row
    includes the number of reporting channels and their power spread, to expose discrepancies.
    """
    outputs = OutputPaths.of(spark, "consolidate_channels", out_dir)
    table_names = ("meter_feed", "raw_readings", "reading_files")
    session = session_for_tables(spark, data_dir, *table_names)
    tables = (read_table(session, data_dir, name) for name in table_names)
    history_df = channels.merge_channels(*tables).withColumn(
        "year", F.year("date_time")
    )
    return write_parquet(history_df, outputs.path("reading_history"), "year").drop(
        "year"
    )
