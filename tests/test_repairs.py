"""Tests for recovering readings from malformed lines and ingesting uploaded files.

All malformed input in this module is synthetic.
"""

from loadlens.columns import POWER
from loadlens.operators.repairs import recover_readings
from loadlens.plans.dashboard import publish
from loadlens.plans.ingestion import process_reading_files
from loadlens.sources.outputs import OutputPaths
from tests.rows import HEADER, at, make_input_df, line, values


def test_repairs_only_unambiguous_formats(spark):
    lines = [
        line(1, "1/2/2021", "00:01:00", "-1,5"),
        line(2, "1/2/2021", "00:02:00", " 2,25 kW "),
        line(3, "2021-2-1", "00:03:00", "3"),
        line(4, " 1/2/2021", "7:04:00 ", "4kW"),
        line(5, "1/2/21", "00:05:00", "5"),
        line(6, "1/2/2021", "00:06", "6"),
        line(7, "1/2/2021", "00:07:00", "700 W"),
        line(8, "1/2/2021", "00:08:00", "1,000.5"),
        line(9, "2021-2-30", "00:09:00", "9"),
        line(10, None, None, "1,0"),
    ]
    recovered_df = recover_readings(make_input_df(spark, "raw_readings", lines))
    assert values(
        recovered_df, "date_time", POWER, "power_repaired", "time_repaired"
    ) == [
        (at("2021-02-01 00:01"), -1.5, True, False),
        (at("2021-02-01 00:02"), 2.25, True, False),
        (at("2021-02-01 00:03"), 3.0, False, True),
        (at("2021-02-01 07:04"), 4.0, True, True),
    ]


def test_repair_skips_keys_that_have_a_valid_line(spark):
    lines = [
        line(1, "1/2/2021", "00:00:00", "1,5"),
        line(2, "01/02/2021", "00:00:00", "2"),
        line(4, "2021-02-01", "00:00:00", "4", meter_id=2),
        line(3, "1/2/2021", "00:00:00", "3 kW", meter_id=2),
    ]
    recovered_df = recover_readings(make_input_df(spark, "raw_readings", lines))
    assert values(recovered_df, "meter_id", "line_id", POWER) == [(2, 3, 3.0)]


def test_deduplicates_by_earliest_upload_and_publishes_to_dashboard(
    spark, tables, out_dir
):
    def make_upload(file_id: int, received_date: str, *lines: str) -> dict:
        content = "\n".join([HEADER, *lines])
        return {
            "file_id": file_id,
            "meter_id": 1,
            "content": content,
            "received_at": at(received_date),
        }

    first_ts = "1/1/2021;00:00:00"
    second_ts = "1/1/2021;00:01:00"
    files = [
        make_upload(1, "2021-01-03", f"{first_ts};9", f"{second_ts};2"),
        make_upload(
            2, "2021-01-02", f"{second_ts};?", f"{first_ts};1", f"{first_ts};8"
        ),
    ]
    readings_df = process_reading_files(spark, tables(reading_files=files), out_dir)
    assert values(readings_df, POWER, "file_id", "line_number") == [
        (1.0, 2, 2),
        (2.0, 1, 2),
    ]

    outputs = OutputPaths(out_dir)
    panels_df = publish(spark.read.parquet(outputs.processed), outputs)
    assert values(panels_df.filter("panel = 'total'"), "readings", "avg_power") == [
        (2, 1.5)
    ]
