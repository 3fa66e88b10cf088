"""Compaction produces fewer, sorted files and preserves all rows, even when interrupted."""

import shutil
from collections import Counter
from datetime import timedelta
from math import nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadlens import cli
from loadlens.errors import InputError
from loadlens.sources import compaction
from loadlens.sources.compaction import compact_table
from loadlens.sources.outputs import OutputPaths
from loadlens.streaming.intake import stream_clean_readings
from tests.files import list_data_files, delete_last_commit
from tests.rows import add_file, at, make_input_df, line, reading, values


@pytest.fixture
def load(spark, out_dir):
    def append_to_partition(month: str, *rows: dict) -> None:
        partition_dir = Path(out_dir, f"read_month={month}")
        partition_dir.mkdir(parents=True, exist_ok=True)
        file = partition_dir / f"load-{len(list(partition_dir.iterdir()))}.parquet"
        pq.write_table(make_input_df(spark, "meter_feed", rows).toArrow(), file)

    return append_to_partition


@pytest.fixture
def table(load, out_dir) -> str:
    duplicate_row = reading(1, "2021-01-20", nan)
    load("2021-01", duplicate_row, reading(2, "2021-01-03", None))
    load("2021-01", duplicate_row)
    load("2021-02", reading(3, "2021-02-01", 1.0), reading(4, "2021-02-02", 2.0))
    load("2021-03", reading(5, "2021-03-14 02:30", 1.0), reading(6, "2021-03-02", 2.0))
    load("none", reading(7, None, 1.0))
    load("none", reading(8, None, 2.0))
    return out_dir


def count_stored_rows(path: str) -> Counter:
    files = Path(path).glob("read_month=*/*.parquet")
    return Counter(
        (file.parent.name, repr(row))
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    )


def test_rewrites_only_fragmented_or_unsorted_partitions(spark, table):
    rows_before = count_stored_rows(table)
    february_files = list_data_files(table, "read_month=2021-02")
    report = values(
        compact_table(spark, table, "read_at"),
        "partition",
        "files_before",
        "files_after",
    )
    assert report == [
        ("2021-01", 2, 1),
        ("2021-02", 1, 1),
        ("2021-03", 1, 1),
        ("none", 2, 1),
    ]
    assert (
        count_stored_rows(table) == rows_before
        and list_data_files(table, "read_month=2021-02") == february_files
    )
    for file in Path(table).glob("read_month=2*/*.parquet"):
        timestamps = pq.read_table(file)["read_at"].to_pylist()
        assert timestamps == sorted(timestamps)

    compacted_files = list_data_files(table)
    assert cli.main(["compact", table, "read_at"]) == 0
    assert (
        list_data_files(table) == compacted_files
        and spark.read.parquet(table).count() == rows_before.total()
    )


def test_rejects_multiple_partition_columns(spark, load, table):
    load("2021-04/meter_id=1", reading(9, "2021-04-01", 1.0))
    with pytest.raises(InputError, match="one partition column"):
        compact_table(spark, table, "read_at")


def test_splits_large_partition_to_target_file_size(spark, load, out_dir):
    load(
        "2021-01",
        *(
            reading(n, at("2021-01-01") + timedelta(seconds=97 * n), n / 7)
            for n in range(20_000)
        ),
    )
    assert (
        compact_table(spark, out_dir, "read_at", target_bytes=100_000)
        .first()
        .files_after
        > 2
    )
    assert all(
        25_000 < file.stat().st_size < 200_000
        for file in Path(out_dir).glob("read*/*.parquet")
    )
    assert count_stored_rows(out_dir).total() == 20_000


@pytest.mark.usefixtures("no_success_markers")
def test_rerun_recovers_partition_lost_during_interruption(spark, load, table):
    rows_before = count_stored_rows(table)
    original_publish = compaction._publish

    def publish_then_interrupt(*args):
        original_publish(*args)
        shutil.rmtree(Path(table, "read_month=2021-01"))
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(compaction, "_publish", publish_then_interrupt)
        compact_table(spark, table, "read_at")
    load("none", reading(9, None, 3.0))
    assert values(compact_table(spark, table, "read_at"), "files_after") == [1] * 4
    assert (
        count_stored_rows(table) > rows_before
        and count_stored_rows(table).total() == rows_before.total() + 1
    )


def test_stream_resumes_after_compaction(spark, tables, out_dir):
    data_dir = tables()
    processed_path = OutputPaths(out_dir).processed
    lines = [line(n, "1/1/2021", f"0{n}:00:00", "1") for n in range(4)]
    for raw_line in lines[:3]:
        add_file(data_dir, "raw_readings", [raw_line])
        stream_clean_readings(spark, data_dir, out_dir)
    delete_last_commit(out_dir)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(compaction, "_publish", lambda *_: 1 / 0)
        compact_table(spark, processed_path, "date_time")
    with pytest.raises(
        (InputError, StreamingQueryException), match="run it again first"
    ):
        stream_clean_readings(spark, data_dir, out_dir)

    assert values(
        compact_table(spark, processed_path, "date_time"), "files_before", "files_after"
    ) == [(3, 2)]
    compacted_files = list_data_files(processed_path)
    compact_table(spark, processed_path, "date_time")
    assert list_data_files(processed_path) == compacted_files
    add_file(data_dir, "raw_readings", [lines[0] | {"line_id": 9}, lines[3]])
    assert values(stream_clean_readings(spark, data_dir, out_dir), "line_id") == [
        0,
        1,
        2,
        3,
    ]
