"""Check that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loadlens import cli
from loadlens.columns import POWER
from loadlens.jobs import discover_jobs
from loadlens.operators.cleaning import LINE_KEY
from loadlens.plans.dashboard import dashboard_refresh
from loadlens.plans.ingestion_sql import INGEST_READING_FILES, VALIDATE_READING_FILES
from loadlens.plans.training import elastic_net_fit
from loadlens.sources.merged import MergedTable
from loadlens.sources.outputs import OutputPaths
from loadlens.streaming import intake, monitoring, prediction
from loadlens.streaming.runner import SMALL_STATE_PARTITIONS, StreamOptions
from tests import awkward
from tests.brute_force import query_shared_input
from tests.compare import assert_same_rows, run_query, get_reference_sql
from tests.files import list_data_files, delete_last_commit, read_json_rows
from tests.rows import add_file, at, line, reading, saved_model, values
from tests.tasks import measure_row_metrics

STATIC_TABLES = ("meters", "saved_models")
STREAMING_JOBS = [
    job for name, job in discover_jobs().items() if name.startswith("stream_")
]


@pytest.fixture
def run_with_a_stop(spark, tables, out_dir, no_success_markers):
    """Return a runner that streams the edge-case tables in three out-of-order batches, replaying the second."""

    def run(job):
        rows_by_table = awkward.tables()
        data_dir = tables(
            **{
                table_name: rows_by_table.pop(table_name)
                for table_name in STATIC_TABLES
            }
        )
        for batch_index in range(3):
            for table_name in rows_by_table:
                add_file(
                    data_dir, table_name, rows_by_table[table_name][batch_index::3]
                )
            result_df = job(spark, data_dir, out_dir)
            if batch_index == 1:
                delete_last_commit(out_dir)
        return result_df

    return run


@pytest.mark.parametrize(
    "job", [job for job in STREAMING_JOBS if get_reference_sql(job)]
)
def test_stream_matches_batch_result(run_with_a_stop, awkward_dir, job):
    assert_same_rows(
        run_with_a_stop(job), run_query(awkward_dir, get_reference_sql(job))
    )


def test_clean_stream_keeps_one_valid_line_per_key(run_with_a_stop, awkward_dir):
    actual_pdf = run_with_a_stop(intake.stream_clean_readings).toPandas()
    valid_pdf = (
        query_shared_input(awkward_dir, "valid")
        .drop(columns=POWER)
        .rename(columns={"power": POWER})
    )
    assert (
        len(actual_pdf)
        == len(actual_pdf.groupby(list(LINE_KEY)))
        == len(valid_pdf.groupby(list(LINE_KEY)))
    )
    assert len(actual_pdf.merge(valid_pdf)) == len(actual_pdf)
    date_parts = actual_pdf.date_time.dt
    assert (actual_pdf.hour == date_parts.hour).all() and (
        actual_pdf.year == date_parts.year
    ).all()


def test_refit_stream_matches_batch_fit(spark, run_with_a_stop, awkward_dir):
    stream_fit_df = run_with_a_stop(prediction.stream_model_refit)
    batch_fit_df = elastic_net_fit(spark, awkward_dir)
    assert values(stream_fit_df, "term", "readings") == values(
        batch_fit_df, "term", "readings"
    )
    weights = [
        dict(values(df, "term", "weight")) for df in (stream_fit_df, batch_fit_df)
    ]
    assert weights[0] == pytest.approx(weights[1], abs=1e-6)


def test_intake_writes_lines_and_rejected_files_exactly_once(
    spark, run_with_a_stop, awkward_dir, out_dir
):
    run_with_a_stop(intake.stream_file_intake)
    lines_df = spark.read.parquet(OutputPaths(out_dir).path("uploaded_lines")).drop(
        "batch"
    )
    assert_same_rows(lines_df, run_query(awkward_dir, INGEST_READING_FILES))
    expected_rejected = run_query(
        awkward_dir, f"{VALIDATE_READING_FILES} WHERE status <> 'ok'"
    )
    rejected_df = spark.read.parquet(OutputPaths(out_dir).path("refused_files"))
    assert_same_rows(
        rejected_df.select(expected_rejected.column_names), expected_rejected
    )
    assert "content" in rejected_df.columns


def test_late_reading_merges_two_sessions(spark, tables, out_dir):
    job = monitoring.stream_recording_sessions
    data_dir = tables(meter_feed=[reading(1, "2021-12-31 22:00", 1.0)])
    add_file(data_dir, "meter_feed", [reading(2, "2022-01-01 02:00", 2.0)])
    assert (
        job(spark, data_dir, out_dir, StreamOptions(max_files_per_batch=1)).count() == 2
    )
    add_file(data_dir, "meter_feed", [reading(3, "2022-01-01 00:00", 6.0)])
    merged_session = (1, at("2021-12-31 22:00"), at("2022-01-01 02:00"), 3, 3.0, 6.0)
    assert [tuple(row) for row in job(spark, data_dir, out_dir).collect()] == [
        merged_session
    ]


@pytest.mark.parametrize("is_stopped", [False, True])
def test_session_extended_past_month_end_moves_to_next_partition(
    spark, tables, out_dir, is_stopped
):
    job = monitoring.stream_recording_sessions
    feed = [reading(1, "2021-06-01 12:00", 1.0), reading(2, "2021-12-31 23:00", 2.0)]
    data_dir = tables(meter_feed=feed)
    job(spark, data_dir, out_dir)
    june_files = list_data_files(out_dir, "sessions", "year_month=202106")
    add_file(data_dir, "meter_feed", [reading(3, "2022-01-01 01:00", 4.0)])
    if is_stopped:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            # Inject a failure after the January partition is written but before December's is cleared.
            patch.setattr(MergedTable, "_empty", lambda *_: 1 / 0)
            job(spark, data_dir, out_dir)
    job(spark, data_dir, out_dir)
    sessions_df = spark.read.parquet(OutputPaths(out_dir).path("sessions"))
    assert values(sessions_df, "year_month", "readings") == [(202106, 1), (202201, 2)]
    assert list_data_files(out_dir, "sessions", "year_month=202106") == june_files


def test_alert_window_spans_batches_and_months(spark, tables, out_dir):
    job = monitoring.stream_overload_alerts
    meters = [{"meter_id": 1, "contract_kw": 3.0}]
    data_dir = tables(meter_feed=[reading(1, "2022-01-01 00:20", 5.0)], meters=meters)
    add_file(data_dir, "meter_feed", [reading(1, "2022-01-01 00:20", 5.0)])
    assert job(spark, data_dir, out_dir, StreamOptions(max_files_per_batch=1)).isEmpty()
    add_file(data_dir, "meter_feed", [reading(2, "2021-12-31 23:40", 4.0)])
    alerts = values(
        job(spark, data_dir, out_dir), "window_start", "overloads", "max_power"
    )
    assert alerts == [(at("2021-12-31 23:30"), 2, 5.0)]


def test_redelivery_deduplication_prunes_older_partitions(spark, tables, out_dir):
    job = monitoring.stream_hourly_load
    data_dir = tables(meter_feed=[reading(1, "2021-06-01 12:00", 1.0)])
    job(spark, data_dir, out_dir)
    late_reading = reading(2, "2021-06-01 12:30", 3.0, received_at=at("2022-05-01"))
    add_file(data_dir, "meter_feed", [late_reading])
    job(spark, data_dir, out_dir)

    # Corrupt the first batch's files so that any later batch that reads them fails.
    first_batch_files = list(
        Path(out_dir).glob("progress/*/*/received_until=20210601/*/*.parquet")
    )
    assert first_batch_files
    for file in first_batch_files:
        file.write_text("not parquet")
    add_file(
        data_dir,
        "meter_feed",
        [late_reading, late_reading | {"reading_id": 0, POWER: 5.0}],
    )
    assert values(job(spark, data_dir, out_dir), "readings", "avg_power") == [(3, 3.0)]


def test_recovers_when_first_batch_failed_before_writing_files(spark, tables, out_dir):
    Path(out_dir, "live_predictions/received_until=20210601/batch=0/_temporary").mkdir(
        parents=True
    )
    feed = [reading(1, "2021-06-01 12:00", 3.0)]
    models = [saved_model(1, "2021-01-01", 1.0)]
    data_dir = tables(meter_feed=feed, saved_models=models)
    assert values(
        prediction.stream_score_readings(spark, data_dir, out_dir), "residual"
    ) == [2.0]


def test_stream_with_trigger_interval_polls_for_new_files(spark, tables, out_dir):
    def wait_for_commit(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not any(Path(out_dir).glob(f"progress/*/checkpoint/commits/{batch_id}")):
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    data_dir = tables(meter_feed=[reading(1, "2021-06-01 12:00", 1.0)])
    options = StreamOptions(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitoring.stream_latest_reading, spark, data_dir, out_dir, options
        )
        try:
            wait_for_commit(0)
            add_file(data_dir, "meter_feed", [reading(2, "2021-06-01 13:00", 2.0)])
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(future.result(), "reading_id") == [2]


def test_stream_leaves_spark_session_unchanged(spark, configure, empty_dir, out_dir):
    configure("spark.sql.shuffle.partitions", "200")
    assert intake.stream_clean_readings(spark, empty_dir).isEmpty()
    assert monitoring.stream_dashboard_profiles(spark, empty_dir, out_dir).isEmpty()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    assert spark.streams.active == []
    state_store_dirs = Path(out_dir).glob("progress/*/checkpoint/state/0/[0-9]*")
    assert len(list(state_store_dirs)) == SMALL_STATE_PARTITIONS


def test_batch_covering_two_days_does_not_scan_full_month(spark, tables, out_dir):
    timestamps = [
        at("2021-03-01") + timedelta(minutes=n * 7919 % 40_000) for n in range(40_000)
    ]
    lines = [
        line(n, f"{ts:%d/%m/%Y}", f"{ts:%H:%M:%S}", "1")
        for n, ts in enumerate(timestamps)
    ]
    data_dir = tables(raw_readings=lines)
    intake.stream_clean_readings(spark, data_dir, out_dir)
    duplicate_line = line(-1, "02/03/2021", "00:00:00", "9")
    new_line = line(-2, "27/03/2021", "00:00:30", "2")
    add_file(data_dir, "raw_readings", [duplicate_line, new_line])
    assert (
        measure_row_metrics(
            spark, lambda: intake.stream_clean_readings(spark, data_dir, out_dir)
        ).read
        < len(lines) / 4
    )
    assert values(
        spark.read.parquet(OutputPaths(out_dir).processed).where("line_id < 0"),
        "line_id",
    ) == [-2]


def test_dashboard_includes_lines_streamed_after_batch_refresh(spark, tables, out_dir):
    data_dir = tables(raw_readings=[line(1, "1/1/2021", "00:00:00", "1")])
    dashboard_refresh(spark, data_dir, out_dir)
    add_file(
        data_dir,
        "raw_readings",
        [line(2, "1/1/2021", "00:00:00", "9"), line(3, "1/2/2021", "08:00:00", "4")],
    )
    assert values(
        intake.stream_clean_readings(spark, data_dir, out_dir), "line_id"
    ) == [1, 3]
    assert cli.main(["dashboard", out_dir]) == 0
    (cards,) = read_json_rows(out_dir, "dashboard", "cards")
    assert (cards["total_records"], cards["total_power"]) == (2, 5.0)
