"""Check that task count, not task size, grows with the input, and that full-row shuffles are minimized."""

from pathlib import Path

import pytest

from loadlens import session
from loadlens.jobs import discover_jobs
from loadlens.plans.batch import BatchConfig, build_processed, run_batch
from loadlens.sources.tables import read_table, table_path
from loadlens.sources.text import TextFormat, read_logger_text, write_logger_text
from tests.compare import assert_same_rows, open_tables, run_query, get_reference_sql
from tests.rows import write_tables
from tests.tasks import collect_task_metrics, measure_row_metrics

NUM_ROWS = 24_000

# Synthetic readings for 20 meters, with every 50th duplicated. Padding makes each table about 25 MB.
FEED_SQL = f"""
SELECT n AS reading_id, n // 1200 AS meter_id,
       TIMESTAMP '2022-12-25' + to_minutes(15 * (n % 1200 - (n % 50 = 1)::INT)) AS read_at,
       (n // 7 % 90 / 8)::DOUBLE AS global_active_power, read_at AS received_at, repeat('x', 1000) || n AS remark
FROM range({NUM_ROWS}) AS numbers(n)"""

LINES_SQL = f"""
SELECT reading_id AS line_id, meter_id, strftime(read_at, '%d/%m/%Y') AS reading_date,
       strftime(read_at, '%H:%M:%S') AS reading_time,
       if(reading_id % 99 = 0, '?', global_active_power::VARCHAR) AS global_active_power,
       '0' AS global_reactive_power, '230' AS voltage, '1' AS global_intensity,
       '1' AS sub_metering_1, '2' AS sub_metering_2, '3' AS sub_metering_3, remark, received_at
FROM ({FEED_SQL})"""


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory) -> str:
    data_dir = write_tables(tmp_path_factory.mktemp("large"))
    with open_tables(data_dir) as connection:
        for table_name, query in {
            "meter_feed": FEED_SQL,
            "raw_readings": LINES_SQL,
        }.items():
            file = Path(table_path(data_dir, table_name), "large.parquet")
            connection.execute(
                f"COPY ({query}) TO '{file}' (COMPRESSION uncompressed, ROW_GROUP_SIZE 2048)"
            )
    return data_dir


@pytest.fixture
def largest_task(spark, configure, tmp_path):
    """Default to one partition and return a function measuring the most shuffle records any task reads or writes."""
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.files.minPartitionNum", "1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def get_max_shuffle_records(task: dict) -> int:
        records_written = task["Shuffle Write Metrics"]["Shuffle Records Written"]
        return max(records_written, task["Shuffle Read Metrics"]["Total Records Read"])

    return lambda job: max(
        map(get_max_shuffle_records, collect_task_metrics(spark, tmp_path, job))
    )


@pytest.mark.parametrize("name", ["stuck_meter_runs", "meter_summary"])
def test_large_feed_is_deduplicated_and_sorted_in_multiple_tasks(
    spark, largest_task, large_dir, name
):
    assert largest_task(lambda: discover_jobs()[name](spark, large_dir)) < NUM_ROWS / 2


def test_with_small_tasks_preserves_original_session_and_smaller_split_size(
    spark, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1k")
    original_conf = spark.conf.getAll
    small_session, large_session, huge_session = (
        session.with_small_tasks(spark, num_tasks * 4096, 4096)
        for num_tasks in (2, 100, 10**9)
    )
    assert spark.conf.getAll == original_conf
    assert session.with_small_tasks(spark, 4096, 4096) is spark
    assert list(
        map(session.shuffle_partitions, (small_session, large_session, huge_session))
    ) == [8, 201, session.MOST_SMALL_TASKS]
    assert (
        session.size_setting(large_session, "spark.sql.files.maxPartitionBytes") == 1024
    )
    assert (
        large_session.conf.get("spark.sql.session.timeZone")
        == original_conf["spark.sql.session.timeZone"]
    )


@pytest.mark.parametrize(
    "name", ["stuck_meter_runs", "reading_gaps", "forecast_accuracy"]
)
def test_small_tasks_do_not_change_results(spark, monkeypatch, awkward_dir, name):
    monkeypatch.setattr("loadlens.sources.tables.TASK_BYTES", 2048)
    job = discover_jobs()[name]
    result_df = job(spark, awkward_dir)
    assert result_df.sparkSession is not spark
    assert_same_rows(result_df, run_query(awkward_dir, get_reference_sql(job)))


def test_quarantine_shuffles_full_rows_only_for_candidates(spark, configure, large_dir):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        measure_row_metrics(
            spark, lambda: discover_jobs()["quarantine_raw_readings"](spark, large_dir)
        ).shuffled
        < 1.2 * NUM_ROWS
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_quarantine_is_exact_regardless_of_bloom_filter_saturation(
    spark, configure, monkeypatch, awkward_dir, words
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("loadlens.operators.joins.MOST_FILTER_WORDS", words)
    job = discover_jobs()["quarantine_raw_readings"]
    assert_same_rows(
        job(spark, awkward_dir), run_query(awkward_dir, get_reference_sql(job))
    )


def test_clean_stream_shuffles_each_line_at_most_once(spark, large_dir):
    assert (
        0
        < measure_row_metrics(
            spark, lambda: discover_jobs()["stream_clean_readings"](spark, large_dir)
        ).shuffled
        <= NUM_ROWS
    )


def test_clean_stream_splits_backlog_across_tasks_and_resumes(
    spark, largest_task, tables, large_dir, out_dir
):
    job = discover_jobs()["stream_clean_readings"]
    data_dir = tables()
    backlog = Path(table_path(large_dir, "raw_readings"), "large.parquet").read_bytes()
    Path(table_path(data_dir, "raw_readings"), "first.parquet").write_bytes(backlog)
    assert largest_task(lambda: job(spark, data_dir, out_dir).limit(0)) < NUM_ROWS / 2
    Path(table_path(data_dir, "raw_readings"), "again.parquet").write_bytes(backlog)
    assert job(spark, data_dir, out_dir).count() == len(
        {n - (n % 50 == 1) for n in range(NUM_ROWS) if n % 99}
    )


def test_gzipped_text_round_trip_matches_plain_text(spark, awkward_dir, tmp_path):
    round_trip_dfs = []
    for dir_name, gzipped in {"plain": False, "packed": True}.items():
        text_format = TextFormat(multi_line=True, gzipped=gzipped)
        write_logger_text(
            read_table(spark, awkward_dir, "raw_readings"),
            str(tmp_path / dir_name),
            text_format,
        )
        round_trip_dfs.append(
            read_logger_text(spark, str(tmp_path / dir_name / "part-*"), text_format)
        )
    assert {file.suffix for file in tmp_path.glob("packed/part-*")} == {".gz"}
    assert_same_rows(*round_trip_dfs)


def test_large_text_input_is_cleaned_in_multiple_tasks(
    spark, monkeypatch, largest_task, large_dir, tmp_path, out_dir
):
    monkeypatch.setattr("loadlens.sources.text.TASK_BYTES", 8 * 1024**2)
    config = BatchConfig(str(tmp_path / "text"), out_dir)
    write_logger_text(read_table(spark, large_dir, "raw_readings"), config.input_path)
    assert largest_task(lambda: build_processed(spark, config)[0]) < NUM_ROWS / 2


@pytest.mark.parametrize(
    "name",
    [
        "data_smoke_check",
        "cleaning_audit",
        "repair_raw_readings",
        "sub_meter_breakdown",
    ],
)
def test_reports_clean_large_input_in_multiple_tasks(
    spark, largest_task, large_dir, name
):
    assert largest_task(lambda: discover_jobs()[name](spark, large_dir)) < NUM_ROWS / 2


def test_small_tasks_do_not_change_batch_summary(
    spark, monkeypatch, large_dir, tmp_path, out_dir
):
    config = BatchConfig(str(tmp_path / "text"), out_dir, TextFormat(gzipped=True))
    write_logger_text(
        read_table(spark, large_dir, "raw_readings"),
        config.input_path,
        config.text_format,
    )
    baseline_summary = run_batch(spark, config).first().asDict()
    monkeypatch.setattr("loadlens.sources.text.GZIPPED_TASK_BYTES", 64 * 1024)
    assert run_batch(spark, config).first().asDict() == pytest.approx(baseline_summary)


def test_dashboard_refresh_cleans_and_writes_large_input_in_multiple_tasks(
    spark, largest_task, large_dir
):
    assert (
        largest_task(lambda: discover_jobs()["dashboard_refresh"](spark, large_dir))
        < NUM_ROWS / 2
    )


@pytest.mark.parametrize(
    "name", ["duplicate_conflicts", "meter_data_quality", "consolidate_channels"]
)
def test_large_input_is_grouped_by_timestamp_in_multiple_tasks(
    spark, largest_task, large_dir, name
):
    assert largest_task(lambda: discover_jobs()[name](spark, large_dir)) < NUM_ROWS / 2
