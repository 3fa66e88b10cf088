"""Compare column expressions with Python's built-in parsing and calendar functions."""

import math
import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, split

from loadlens.functions import clock, parsing
from loadlens.operators.features import with_calendar, with_labels
from loadlens.sources.tables import create_local_dataframe
from tests.rows import at

FEW_LARGE_EXAMPLES = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, data_type: str, inputs: list) -> list:
    df = create_local_dataframe(
        spark, [{"value": value} for value in inputs], f"value {data_type}"
    )
    return [result for (result,) in df.select(expression).collect()]


def test_parse_number(spark):
    valid = {"1.5": 1.5, " +1.500 ": 1.5, "-2": -2, "3.": 3, ".5": 0.5, "2.5E-1": 0.25}
    invalid = [
        None,
        "",
        "?",
        ".",
        "--",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1e",
        "1,5",
        "2 kW",
    ]
    invalid += [
        "1d",
        "1.F",
        "0x1p3",
        "-0X.8P1",
        "1\n",
        "\t1",
        " \0 1",
        "1/",
        "1_0",
        "١",
    ]
    actual = evaluate(
        spark, parsing.parse_number("value"), "string", [*valid, *invalid]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def reference_parse_number(text: str) -> float | None:
    if not text.isprintable():
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


@FEW_LARGE_EXAMPLES
@given(
    st.lists(st.text("0129.+-eE dFxXp/\t\n", max_size=6), min_size=100, max_size=300)
)
def test_parse_number_matches_python(spark, texts):
    actual = evaluate(spark, parsing.parse_number("value"), "string", texts)
    assert actual == [reference_parse_number(text) for text in texts]


def test_missing_values(spark):
    texts = [None, "", "  ", "?", " ? ", "??", "\t", "0"]
    assert (
        evaluate(spark, parsing.is_missing("value"), "string", texts)
        == [True] * 5 + [False] * 3
    )


def test_parse_date_time(spark):
    valid = {
        "1/1/2007|00:00:00": at("2007-01-01"),
        "01/02/2007|23:59:59": at("2007-02-01 23:59:59"),
        "29/2/2024|12:00:00": at("2024-02-29 12:00"),
        "10/3/2024|02:30:00": at("2024-03-10 02:30"),
    }
    bad_dates = [
        "29/2/2023",
        "31/4/2023",
        "0/1/2023",
        "1/13/2023",
        "1/1/07",
        "001/1/2007",
        "1/1/0000",
    ]
    bad_dates += [" 1/1/2007", "1/1/2007\n", "2007-01-01", ""]
    bad_times = [
        "24:00:00",
        "12:60:00",
        "12:00:60",
        "7:05:00",
        "12:00",
        "12:00:00 ",
        "12:00:00Z",
        "",
    ]
    invalid = [f"{date}|12:00:00" for date in bad_dates] + [
        f"1/1/2007|{time}" for time in bad_times
    ]
    fields = split("value", re.escape("|"))
    parsed = parsing.parse_date_time(fields[0], fields[1])
    actual = evaluate(spark, parsed, "string", [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_clock_functions_ignore_daylight_saving(spark):
    dst_gap_time = at("2024-03-10 02:30:10.5")
    midnight = clock.timestamp_ntz_literal(at("2024-03-10"))

    def evaluate_in_dst_gap(expression):
        return evaluate(spark, expression, "timestamp_ntz", [dst_gap_time])[0]

    assert evaluate_in_dst_gap(clock.hour_start("value")) == at("2024-03-10 02:00")
    assert evaluate_in_dst_gap(clock.seconds_between(midnight, "value")) == 9010.5
    assert evaluate_in_dst_gap(
        clock.timestamp_ntz_literal(dst_gap_time) == col("value")
    )


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
        min_size=50,
        max_size=90,
    )
)
def test_calendar_features_match_python(spark, timestamps):
    df = create_local_dataframe(
        spark, [{"read_at": ts} for ts in timestamps], "read_at timestamp_ntz"
    )
    for row in with_labels(with_calendar(df)).collect():
        ts = row.read_at
        is_peak = 7 <= ts.hour <= 10 or 18 <= ts.hour <= 22
        assert row.asDict() == {
            "read_at": ts,
            "hour": ts.hour,
            "day_of_week": ts.isoweekday() % 7 + 1,
            "month": ts.month,
            "year": ts.year,
            "day_of_month": ts.day,
            "is_peak_hour": int(is_peak),
            "season": ["Winter", "Spring", "Summer", "Fall"][ts.month % 12 // 3],
            "day_name": ts.ctime()[:3],
            "month_name": ts.ctime()[4:7],
            "period": "Peak" if is_peak else "Off-Peak",
        }
