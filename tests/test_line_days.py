"""Clustering cleaned rows by meter and day keeps the data compact without changing any rows."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from loadlens.operators import cleaning
from loadlens.plans.batch import store_processed
from loadlens.sources.outputs import OutputPaths
from loadlens.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.tasks import collect_task_metrics

NUM_ROWS = 96_000

# Synthetic hourly readings for 400 meters over ten days, with one delivery per meter per day.
HOURLY_LINES_SQL = f"""
SELECT id AS line_id, xxhash64(id DIV 24 % 400) AS meter_id, concat(id DIV 9600 + 1, '/1/2021') AS reading_date,
       format_string('%02d:00:00', id % 24) AS reading_time, string(id % 90 / 8) AS global_active_power,
       '0' AS global_reactive_power, '230' AS voltage, '1' AS global_intensity, md5(string(id DIV 24)) AS delivery
FROM range(0, {NUM_ROWS}, 1, 2)"""


@pytest.fixture
def storing_tasks(spark, configure, tmp_path_factory, out_dir):
    """Provide a function that writes rows with a given shuffle partition count and returns task metrics."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def write_and_collect_metrics(raw_df, num_partitions: int) -> list[dict]:
        configure("spark.sql.shuffle.partitions", str(num_partitions))
        return collect_task_metrics(
            spark,
            tmp_path_factory.mktemp("log"),
            lambda: store_processed(raw_df, OutputPaths(out_dir))[0],
        )

    return write_and_collect_metrics


def max_shuffle_records_read(tasks: list[dict]) -> int:
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)


def test_shuffle_size_does_not_grow_with_partition_count(spark, storing_tasks):
    runs = (
        storing_tasks(spark.sql(HOURLY_LINES_SQL), num_partitions)
        for num_partitions in (2, 32)
    )
    baseline_bytes, scaled_bytes = (
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        for tasks in runs
    )
    assert scaled_bytes < 1.05 * baseline_bytes
    assert scaled_bytes < 30 * NUM_ROWS


def test_meter_day_rows_are_stored_contiguously(spark, storing_tasks, out_dir):
    storing_tasks(spark.sql(HOURLY_LINES_SQL), 8)
    stored_df = spark.read.parquet(OutputPaths(out_dir).processed)
    span = F.max("_metadata.row_index") - F.min("_metadata.row_index") + 1
    spans_df = stored_df.groupBy("meter_id", "reading_date", "_metadata.file_path").agg(
        span.alias("span")
    )
    assert [row.span for row in spans_df.collect()] == [24] * (NUM_ROWS // 24)


def test_task_count_scales_with_row_count(spark, monkeypatch, storing_tasks):
    monkeypatch.setattr("loadlens.operators.line_days.TASK_LINES", NUM_ROWS // 8)
    assert (
        0
        < max_shuffle_records_read(storing_tasks(spark.sql(HOURLY_LINES_SQL), 1))
        < NUM_ROWS / 6
    )


@pytest.mark.parametrize("date", ["1/1/2021", None])
def test_skewed_day_is_split_across_tasks(spark, storing_tasks, date):
    time = expr(
        "format_string('%02d:%02d:%02d', line_id DIV 3600, line_id DIV 60 % 60, line_id % 60)"
    )
    skewed_cols = {
        "meter_id": lit(1),
        "reading_date": lit(date).cast("string"),
        "reading_time": time,
    }
    assert (
        0
        < max_shuffle_records_read(
            storing_tasks(spark.sql(HOURLY_LINES_SQL).withColumns(skewed_cols), 8)
        )
        < NUM_ROWS / 6
    )


@pytest.mark.parametrize(
    ("crowded_lines", "most_days"), [(10_000, 10_000), (3, 10_000), (1, 10_000), (1, 5)]
)
def test_skew_thresholds_do_not_change_rows_or_audit(
    spark, monkeypatch, awkward_dir, out_dir, crowded_lines, most_days
):
    monkeypatch.setattr("loadlens.operators.line_days.CROWDED_LINES", crowded_lines)
    monkeypatch.setattr("loadlens.operators.line_days._MOST_CROWDED_DAYS", most_days)
    raw_df = read_table(spark, awkward_dir, "raw_readings")
    expected_audit = Observation()
    stored_df, audit = store_processed(raw_df, OutputPaths(out_dir))
    assert_same_rows(stored_df, cleaning.processed(raw_df, expected_audit))
    assert audit == expected_audit.get
