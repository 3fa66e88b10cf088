"""Scalability tests for column pruning, predicate pushdown, scan counts and data skew."""

from datetime import timedelta
from pathlib import Path

import pytest

from loadlens.jobs import discover_jobs
from loadlens.operators import blocks
from loadlens.operators.tasks import SPLITS_PER_TASK, coalesce_partitions
from loadlens.plans import profiles
from loadlens.sources.tables import table_path
from tests import awkward
from tests.compare import assert_same_rows, open_tables, run_query, get_reference_sql
from tests.rows import at, reading, write_tables
from tests.tasks import collect_task_metrics, measure_row_metrics

NUM_ROWS = 90_000
NUM_FILES = 8

# Synthetic two-year feed. A third of the rows share one timestamp on meter 1 (half exact duplicates,
# half with new IDs); a third belong to meter 2; the rest are spread over 300 meters in 3 districts.
SKEWED_FEED_SQL = f"""
SELECT if(n % 6 = 0, 0, n) AS reading_id, [1, 2, 3 + n // 3 % 300][n % 3 + 1] AS meter_id,
       TIMESTAMP '2022-01-01' + to_minutes(if(n % 3 = 0, 600, n * 11)) AS read_at,
       if(n % 3 = 0, 9, n % 997 / 100)::DOUBLE AS global_active_power,
       read_at + INTERVAL 1 MINUTE AS received_at, n
FROM range({NUM_ROWS}) AS numbers(n)"""

SKEWED_TABLE_QUERIES = {
    "meter_feed": "FROM feed",
    "raw_readings": """
        SELECT n AS line_id, meter_id, strftime(read_at, '%d/%m/%Y') AS reading_date,
               strftime(read_at, '%H:%M:%S') AS reading_time,
               global_active_power::VARCHAR AS global_active_power, '0' AS global_reactive_power,
               '230' AS voltage, '1' AS global_intensity, received_at, n FROM feed""",
    "issued_forecasts": """
        SELECT n AS forecast_id, 'team' AS forecaster, meter_id, read_at AS target_at,
               1::DOUBLE AS forecast_kw, read_at - INTERVAL 1 DAY AS issued_at, n
        FROM feed WHERE meter_id > 1 OR n = 0""",
    "reading_corrections": """
        SELECT reading_id AS correction_id, meter_id, read_at, 'replace' AS change_kind,
               global_active_power, received_at AS issued_at, n FROM feed""",
    "meters": """
        SELECT n AS meter_id, (n % 3)::VARCHAR AS district, 5::DOUBLE AS contract_kw, n
        FROM range(303) AS numbers(n)""",
}

# One job for each full-row shuffle pattern in the library.
SHUFFLING_JOBS = """
    dashboard_refresh cleaning_audit quarantine_raw_readings repair_raw_readings duplicate_conflicts
    meter_data_quality late_arrival_report fill_missing_power unusual_readings upsert_deliveries
    apply_corrections year_over_year_trend load_duration_curve distribution_sample prediction_sample
    meter_summary daily_energy rolling_power high_load_episodes district_peak_demand meter_models
    forecast_accuracy stream_clean_readings stream_hourly_load stream_recording_sessions
    stream_overload_alerts stream_forecast_errors consolidate_channels""".split()

ORDERED_JOBS = """
    reading_gaps fill_missing_power unusual_readings stuck_meter_runs daily_energy rolling_power
    high_load_episodes""".split()

DENSE_DAY_ROWS = 86_400 // 5
BURST_POWERS = [90.0, None, None, None, 0.25, 1.5, 1.5, 1.5] + [
    step / 8 for step in range(32)
]


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    data_dir = write_tables(tmp_path_factory.mktemp("skewed"))
    with open_tables(data_dir) as connection:
        connection.execute(f"CREATE TABLE feed AS {SKEWED_FEED_SQL}")
        for table_name, sql in SKEWED_TABLE_QUERIES.items():
            for part in range(NUM_FILES):
                query = f"SELECT * EXCLUDE (n) FROM ({sql}) WHERE n // 6 % {NUM_FILES} = {part}"
                file = Path(table_path(data_dir, table_name), f"part-{part}.parquet")
                connection.execute(f"COPY ({query}) TO '{file}'")
    return data_dir


@pytest.fixture
def largest_task(spark, configure, tmp_path):
    """Return a function that runs a job and reports the maximum shuffle records read by any task."""
    # These settings make Spark plan the small test tables as if they were large.
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1")

    def measure_max_shuffle_read(job_name: str, data_dir: str) -> int:
        tasks = collect_task_metrics(
            spark, tmp_path, lambda: discover_jobs()[job_name](spark, data_dir)
        )
        return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)

    return measure_max_shuffle_read


@pytest.mark.parametrize("name", SHUFFLING_JOBS)
def test_hot_keys_do_not_skew_shuffle_reads(largest_task, skewed_dir, name):
    assert 0 < largest_task(name, skewed_dir) < NUM_ROWS / 6


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case tables plus 36 hours of readings from one meter at five-second intervals."""
    rows_by_table = awkward.tables()
    start = at("2021-03-14")
    burst = [
        reading(
            100_000 + n, start + timedelta(seconds=5 * n), BURST_POWERS[n // 7 % 40]
        )
        for n in range(DENSE_DAY_ROWS * 3 // 2)
        if n % 4000 > 200
    ]
    rows_by_table["meter_feed"] += burst
    return write_tables(tmp_path_factory.mktemp("crowded"), **rows_by_table)


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_dense_day_is_split_across_tasks_without_changing_results(
    spark, monkeypatch, largest_task, crowded_dir, name
):
    monkeypatch.setattr(blocks, "CROWDED_ROWS", 1000)
    assert largest_task(name, crowded_dir) < DENSE_DAY_ROWS / 2
    job = discover_jobs()[name]
    assert_same_rows(
        job(spark, crowded_dir), run_query(crowded_dir, get_reference_sql(job))
    )


@pytest.mark.parametrize(
    "name",
    ["hourly_profile", "headline_stats", "measure_summary", "approx_active_meters"],
)
def test_summaries_scan_once_and_shuffle_only_partial_aggregates(
    spark, skewed_dir, tmp_path, name
):
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: discover_jobs()[name](spark, skewed_dir)
    )
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) == NUM_ROWS
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 500
    )


@pytest.mark.parametrize("name", ["reading_gaps", "daily_energy", "high_load_episodes"])
def test_jobs_scan_at_most_twice_with_auto_broadcast_disabled(
    spark, configure, skewed_dir, tmp_path, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: discover_jobs()[name](spark, skewed_dir)
    )
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 2.1 * NUM_ROWS


def test_quarantine_scans_input_twice(spark, configure, skewed_dir):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        measure_row_metrics(
            spark, lambda: discover_jobs()["quarantine_raw_readings"](spark, skewed_dir)
        ).read
        == 2 * NUM_ROWS
    )


def test_hourly_profile_prunes_columns_and_pushes_down_filters(
    spark, small_dir, capsys
):
    profiles.hourly_profile(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<read_at:timestamp_ntz,global_active_power:double>" in plan
    )
    assert (
        "GreaterThanOrEqual(global_active_power" in plan.partition("PushedFilters")[2]
    )


@pytest.mark.parametrize("name", ["duplicate_conflicts", "sub_meter_breakdown"])
def test_text_is_parsed_once_without_python_udfs(spark, small_dir, capsys, name):
    discover_jobs()[name](spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("RLIKE(reading_date") == 1
    assert "Python" not in plan


def test_coalesced_partition_count_scales_with_input_size(spark, configure):
    configure("spark.sql.files.maxPartitionBytes", "8k")

    def count_partitions(num_splits: int) -> int:
        return coalesce_partitions(
            spark.range(1024 * num_splits, numPartitions=2000)
        ).rdd.getNumPartitions()

    assert count_partitions(10) == max(8, spark.sparkContext.defaultParallelism)
    assert count_partitions(500 * SPLITS_PER_TASK) == 500
    assert count_partitions(10**15) == 2000
