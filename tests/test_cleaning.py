"""Test the cleaning stages and upload ingestion against hand-written expected results."""

import pytest
from pyspark.sql import Observation

from loadlens.columns import POWER
from loadlens.operators import cleaning, uploads
from loadlens.plans.ingestion import ingest_reading_files
from loadlens.plans.quality import quarantine_raw_readings
from loadlens.sources.outputs import OutputPaths
from loadlens.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.files import read_json_rows
from tests.rows import HEADER, at, make_input_df, line, values

# The data quality issues in these lines are synthetic.
LINES = [
    line(1, "1/1/2021", "00:00:00", "?"),
    line(2, "1/1/2021", "00:00:00", "1.5", voltage="?"),
    line(3, "1/1/2021", "00:00:00", "9.9", voltage="230"),
    line(4, "01/01/2021", "00:00:00", " 2.5 ", voltage="231.5"),
    line(5, "1/1/2021", "00:01:00", "ERR"),
    line(6, "1/1/2021", "00:01:00", "1.0"),
    line(7, None, None, "1.0"),
    line(8, None, None, "2.0"),
    line(9, "1/1/2021", "00:00:00", "3.5", meter_id=2),
]


@pytest.fixture
def raw(spark):
    return make_input_df(spark, "raw_readings", LINES[::-1])


def test_deduplication_keeps_entire_first_row_with_power(raw):
    assert values(cleaning.clean(raw), "line_id", POWER, "voltage") == [
        (2, 1.5, None),
        (4, 2.5, 231.5),
        (9, 3.5, None),
    ]


def test_rejection_reason_is_first_failing_stage(raw):
    assert values(
        cleaning.rejected_lines(raw), "line_id", "reason", "duplicate_of"
    ) == [
        (1, "missing_power", None),
        (3, "duplicate", 2),
        (5, "bad_power", None),
        (6, "duplicate", 5),
        (7, "bad_time", None),
        (8, "duplicate", 7),
    ]


def test_cleaning_records_audit_counts_in_observation(raw):
    observation = Observation()
    cleaning.clean(raw, observation).collect()
    assert observation.get == dict(
        zip(cleaning.AUDIT_COUNTS, (9, 1, 3, 1, 1, 3), strict=True)
    )


def test_union_of_quarantined_and_clean_lines_equals_input(spark, awkward_dir, out_dir):
    raw_df = read_table(spark, awkward_dir, "raw_readings")
    quarantine_raw_readings(spark, awkward_dir, out_dir)
    quarantined_df = spark.read.parquet(
        OutputPaths(out_dir).path("rejected_lines")
    ).select(raw_df.columns)
    assert_same_rows(
        raw_df.join(cleaning.clean(raw_df), "line_id", "semi").union(quarantined_df),
        raw_df,
    )


def upload(file_id: int, content: str | None) -> dict:
    return {
        "file_id": file_id,
        "meter_id": 1,
        "content": content,
        "received_at": at("2023-01-01"),
    }


def test_parses_each_upload_using_its_own_header(spark):
    reordered_header = HEADER.replace("Date;Time", "Time;Date")
    files = [
        upload(1, f"{HEADER}\r\nd;t; 1 \r\n"),
        upload(2, f"\n{reordered_header}\nt;d;\n"),
    ]
    lines_df = uploads.extract_accepted_lines(
        make_input_df(spark, "reading_files", files)
    )
    assert values(
        lines_df, "file_id", "reading_date", "reading_time", POWER, "voltage"
    ) == [
        (1, "d", "t", " 1 ", None),
        (2, "d", "t", None, None),
    ]


def test_ingestion_reports_rejected_files_and_counts(spark, tables, out_dir):
    incomplete_header = HEADER.replace("Time;", "").replace("Voltage;", "")
    files = [
        upload(1, f"{HEADER}\na\nb"),
        upload(2, f"{incomplete_header}\na"),
        upload(3, HEADER),
    ]
    ingest_reading_files(spark, tables(reading_files=files), out_dir)
    rejections = {
        row["file_id"]: (row["status"], row["missing_columns"])
        for row in read_json_rows(out_dir, "refusal_report")
    }
    assert rejections == {2: ("missing_columns", "Time,Voltage"), 3: ("empty", "")}
    assert read_json_rows(out_dir, "ingestion_report") == [{"rows": 2, "columns": 11}]
