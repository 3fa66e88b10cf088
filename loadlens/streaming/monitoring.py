"""Streaming jobs for live meter monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, greatest, least, lit

from loadlens.functions.clock import month_number
from loadlens.operators import monitoring, profiles
from loadlens.operators.features import with_calendar
from loadlens.operators.monitoring import ALERT_KEY, ALERT_WINDOW, SESSION_GAP
from loadlens.operators.readings import usable
from loadlens.sources.appended import AppendedTable
from loadlens.sources.merged import MergedTable, reduce_with, upsert_by
from loadlens.sources.sinks import is_written, read_json, write_json
from loadlens.sources.tables import read_table, create_local_dataframe
from loadlens.streaming.arrivals import (
    DeduplicationLog,
    ingest_new_readings,
    read_meter_stream,
)
from loadlens.streaming.runner import StreamJob, StreamOptions, merge_batch


def stream_hourly_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally aggregate load by district and clock hour, including late readings.

    Each batch's new readings are merged into ``hourly_load``, so grid operators see each hour update
    as late data arrives. Redeliveries are deduplicated. Returns the reading count and the mean and
    maximum power per district and hour.
    """
    job = StreamJob(spark, "stream_hourly_load", out_dir, options)
    readings_df = read_meter_stream(job, data_dir)
    dedup_log = DeduplicationLog.at(
        spark, job.own_path("counted_readings"), readings_df.schema
    )

    def aggregate_hourly_load(df: DataFrame) -> DataFrame:
        return monitoring.aggregate_district_hours(
            df, read_table(spark, data_dir, "meters")
        )

    schema = aggregate_hourly_load(readings_df).schema
    table = MergedTable.by_month(
        spark, job.outputs.path("hourly_load"), schema, "hour_start"
    )

    def merge_hourly_load(batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = aggregate_hourly_load(dedup_log.take_in(batch_df, batch_id))
        merge_batch(
            table, batch_id, hourly_df, reduce_with(monitoring.summed_district_hours)
        )

    job.for_each_batch(readings_df, merge_hourly_load)
    return table.read().drop("total_power")


def stream_dashboard_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Publish the dashboard's calendar panels after each batch, using bounded state.

    The panels (hour, weekday, month, peak period, season and total) are written to
    ``dashboard/live_panels`` as JSON, so that a page can stay current without a full refresh. All
    usable rows are counted, without deduplication. Returns one row per panel and label.
    """
    job = StreamJob(
        spark, "stream_dashboard_profiles", out_dir, options, small_state=True
    )
    path = job.outputs.path("dashboard", "live_panels")
    cells_df = profiles.aggregate_panel_cells(
        with_calendar(usable(job.read(data_dir, "meter_feed")))
    )

    def build_panels(snapshot_df: DataFrame) -> DataFrame:
        return profiles.panels(snapshot_df).drop("total_power")

    job.for_each_total(
        cells_df, lambda snapshot_df, _: write_json(build_panels(snapshot_df), path)
    )
    empty_panels_df = build_panels(create_local_dataframe(spark, [], cells_df.schema))
    return (
        read_json(spark, path, empty_panels_df.schema)
        if is_written(spark, path)
        else empty_panels_df
    )


def stream_latest_reading(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each meter's latest reading by event time; late data never overwrites a newer reading.

    ``latest_readings`` gives a household's current load and the time its meter last reported,
    without scanning the feed. Ties on event time are broken by the lowest reading ID.
    """
    job = StreamJob(spark, "stream_latest_reading", out_dir, options)
    readings_df = usable(job.read(data_dir, "meter_feed"))
    schema = monitoring.latest_readings(readings_df).schema
    table = MergedTable.by_meter(spark, job.outputs.path("latest_readings"), schema)

    def merge_latest_readings(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = monitoring.latest_readings(batch_df)
        merge_batch(
            table, batch_id, candidates_df, reduce_with(monitoring.latest_readings)
        )

    job.for_each_batch(readings_df.select(schema.names), merge_latest_readings)
    return table.read()


def stream_recording_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Sessionize each meter's readings, merging sessions when a late reading closes the gap.

    A gap of over two hours ends a session, so ``sessions`` shows which periods a meter's data
    covers: each session's start, end, reading count, and mean and maximum power. The table is
    partitioned by session end month; a partition is rewritten only if a new reading falls
    within two hours of one of its sessions.
    """
    job = StreamJob(spark, "stream_recording_sessions", out_dir, options)
    readings_df = read_meter_stream(job, data_dir)
    dedup_log = DeduplicationLog.at(
        spark, job.own_path("counted_readings"), readings_df.schema
    )
    schema = monitoring.sessionize_readings(readings_df).schema
    table = MergedTable.by_month(spark, job.outputs.path("sessions"), schema, "end_at")
    min_partition = month_number(col("start_at") - lit(SESSION_GAP))
    gap = greatest("stored.start_at", "batch.start_at") - least(
        "stored.end_at", "batch.end_at"
    )
    merge_rule = reduce_with(
        monitoring.joined_sessions, "meter_id", near=gap <= lit(SESSION_GAP)
    )

    def merge_sessions(batch_df: DataFrame, batch_id: int) -> None:
        sessions_df = monitoring.sessionize_readings(
            dedup_log.take_in(batch_df, batch_id)
        )
        merge_batch(table, batch_id, sessions_df, merge_rule, min_partition)

    job.for_each_batch(readings_df, merge_sessions)
    return table.read().drop("total_power")


def stream_overload_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain an alert for each sliding window in which a household repeatedly exceeded its limit.

    To ignore isolated spikes, an alert requires at least two readings above the contracted power in
    a one-hour window that slides every 15 minutes. All such readings are stored in ``overloads``.
    Windows with new overloads are recomputed from that table and upserted into ``alerts``.
    """
    job = StreamJob(spark, "stream_overload_alerts", out_dir, options)
    readings_df = read_meter_stream(job, data_dir)
    template_df = readings_df.withColumn("contract_kw", lit(None).cast("double"))
    history_path = job.outputs.path("overloads")
    history = AppendedTable.by_month(spark, history_path, template_df.schema, "read_at")
    schema = monitoring.alerts(template_df).schema
    table = MergedTable.by_month(
        spark, job.outputs.path("alerts"), schema, "window_start"
    )

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        overloads_df = monitoring.overloads(
            batch_df, read_table(spark, data_dir, "meters")
        )
        alerts_df = _get_affected_window_alerts(
            ingest_new_readings(history, batch_id, overloads_df), history, batch_id
        )
        merge_batch(table, batch_id, alerts_df, upsert_by(*ALERT_KEY))

    job.for_each_batch(readings_df, upsert_alerts)
    return table.read()


def _get_affected_window_alerts(
    overloads_df: DataFrame, history: AppendedTable, batch_id: int
) -> DataFrame:
    """Recompute alerts for the windows containing this batch's overloads, counting earlier overloads too."""
    time_bounds = array(
        col("read_at") - lit(ALERT_WINDOW), col("read_at") + lit(ALERT_WINDOW)
    )
    bounds_df = overloads_df.withColumn("read_at", explode(time_bounds))
    combined_df = history.earlier_on_days_of(batch_id, bounds_df).unionByName(
        overloads_df
    )
    affected_windows_df = monitoring.count_overloads_by_window(overloads_df)
    return monitoring.alerts(combined_df).join(
        affected_windows_df, list(ALERT_KEY), "left_semi"
    )
