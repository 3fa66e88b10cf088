"""Test each job on small edge-case inputs against hand-computed results."""

from datetime import date, timedelta
from math import inf, nan, sqrt

import pytest

from loadlens.jobs import discover_jobs
from tests.rows import HEADER, at, line, reading, saved_model

# Predicted power equals the hour of day: (hour - 12) / 4 * 4 + 12. The other terms contribute zero.
HOUR_MODEL = saved_model(
    2,
    "2020-01-01",
    12.0,
    ("hour", 12.0, 4.0, 4.0),
    ("year", 2021.0, 0.0, 9.0),
    ("rain", 0.0, 1.0, 9.0),
)
INVALID_READINGS = [
    reading(-1, None, 7.0),
    reading(-2, "2021-01-03 05:00", nan),
    reading(-3, "2021-01-03 05:00", inf),
]


def feed(*readings: tuple, meter_id: int = 1) -> list[dict]:
    """Build one meter's ``meter_feed`` rows from (timestamp, power[, column overrides dict]) tuples."""
    return [
        reading(1000 * meter_id + n, ts, power, meter_id=meter_id) | dict(*overrides)
        for n, (ts, power, *overrides) in enumerate(readings)
    ]


def forecast(
    forecast_id: int, forecaster: str, target_at: str, kw: float, issued_at: str
) -> dict:
    timestamps = {"target_at": at(target_at), "issued_at": at(issued_at)}
    return {
        "forecast_id": forecast_id,
        "forecaster": forecaster,
        "meter_id": 1,
        "forecast_kw": kw,
    } | timestamps


@pytest.fixture
def check(spark, tables):
    """Return a helper that runs a job and checks its optionally filtered output, ignoring row order."""

    def assert_job_output(
        job_name: str,
        expected: list[tuple],
        where: str = "true",
        **rows_by_table: list[dict],
    ) -> None:
        def normalize_rows(rows) -> list[tuple]:
            rounded = (
                tuple(round(x, 9) + 0.0 if isinstance(x, float) else x for x in row)
                for row in rows
            )
            return sorted(rounded, key=lambda row: [(x is None, x) for x in row])

        assert normalize_rows(
            discover_jobs()[job_name](spark, tables(**rows_by_table))
            .filter(where)
            .collect()
        ) == normalize_rows(expected)

    return assert_job_output


# A duplicated Sunday reading, a Saturday in December (also winter), and a Sunday in New York's DST gap.
SUNDAY_FEED = feed(("2021-01-03 00:59:59", 1.0))
PANEL_FEED = (
    SUNDAY_FEED * 2
    + feed(("2022-12-31 23:00", -2.0), ("2021-03-14 02:30", 8.0), meter_id=2)
    + INVALID_READINGS
)


def test_profiles_by_hour_weekday_and_month(check):
    check(
        "hourly_profile",
        [(0, 2, 1.0), (2, 1, 8.0), (23, 1, -2.0)],
        meter_feed=PANEL_FEED,
    )
    check(
        "weekday_profile",
        [(1, "Sun", 3, 10 / 3), (7, "Sat", 1, -2.0)],
        meter_feed=PANEL_FEED,
    )
    expected_monthly = [(1, "Jan", 2, 1.0), (3, "Mar", 1, 8.0), (12, "Dec", 1, -2.0)]
    check("monthly_profile", expected_monthly, meter_feed=PANEL_FEED)
    nulls = (None,) * 6
    check(
        "hour_weekday_heatmap",
        [(0, 1.0, *nulls), (2, 8.0, *nulls), (23, *nulls, -2.0)],
        meter_feed=PANEL_FEED,
    )


def test_headline_stats(check):
    check(
        "headline_stats",
        [(4, 8.0, 0.008, 2.0, -2.0, 8.0, sqrt(18))],
        meter_feed=PANEL_FEED,
    )
    check(
        "headline_stats", [(1, 1.0, 0.001, 1.0, 1.0, 1.0, None)], meter_feed=SUNDAY_FEED
    )
    check(
        "headline_stats",
        [(0, 0.0, 0.0, None, None, None, None)],
        meter_feed=INVALID_READINGS,
    )


def test_peak_hour_bounds_are_inclusive(check):
    peak = feed(
        *(
            (f"2021-01-01 {time}", 4.0)
            for time in ("07:00", "10:59:59", "18:00", "22:59:59")
        )
    )
    off_peak = feed(
        *(
            (f"2021-01-01 {time}", 1.0)
            for time in ("06:59:59", "11:00", "17:59:59", "23:00")
        )
    )
    check(
        "peak_profile",
        [(0, "Off-Peak", 6, 4, 1.0), (1, "Peak", 4, 4, 4.0)],
        meter_feed=peak + off_peak + INVALID_READINGS,
    )
    check("peak_profile", [(1, "Peak", 4, 4, 4.0)], meter_feed=peak)


def test_season_share_is_computed_from_seasonal_averages(check):
    rows = feed(
        ("2021-02-28", 1.0),
        ("2021-12-01", 3.0),
        ("2021-03-01", 5.0),
        ("2021-11-30", 1.0),
    )
    check(
        "season_share",
        [("Winter", 2, 2.0, 25.0), ("Spring", 1, 5.0, 62.5), ("Fall", 1, 1.0, 12.5)],
        meter_feed=rows,
    )
    zero_sum_rows = feed(("2021-08-31", 1.0), ("2021-09-01", -1.0))
    check(
        "season_share",
        [("Summer", 1, 1.0, None), ("Fall", 1, -1.0, None)],
        meter_feed=zero_sum_rows,
    )


def test_streaming_dashboard_profiles(check):
    overall = (2, 2.0, 1.0, 3.0, sqrt(2))
    peak = (1, 1.0, 1.0, 1.0, None)
    off_peak = (1, 3.0, 3.0, 3.0, None)
    expected = [
        *(
            ("hour", "22", *peak),
            ("period", "Peak", *peak),
            ("hour", "23", *off_peak),
            ("period", "Off-Peak", *off_peak),
        ),
        *(
            ("weekday", "Sun", *overall),
            ("month", "Feb", *overall),
            ("season", "Winter", *overall),
            ("total", "All", *overall),
        ),
    ]
    rows = feed(("2021-02-28 22:59", 1.0), ("2021-02-28 23:00", 3.0)) + INVALID_READINGS
    check("stream_dashboard_profiles", expected, meter_feed=rows)


def test_rollup_subtotals_aggregate_readings_deduplicated_by_id(check):
    rows = feed(
        ("2021-12-31 07:00", 1.0), ("2021-12-31 22:00", 2.0), ("2022-01-01 06:00", 6.0)
    )
    peak = (2, 3.0, 1.5, 2.0)
    off_peak = (1, 6.0, 6.0, 6.0)
    groups = [
        ("2021", "Peak", peak),
        ("2021", "All", peak),
        ("All", "Peak", peak),
        ("All", "All", (3, 9.0, 3.0, 6.0)),
    ]
    groups += [
        ("2022", "Off-Peak", off_peak),
        ("2022", "All", off_peak),
        ("All", "Off-Peak", off_peak),
    ]
    expected = [
        (year, season, period, *totals)
        for year, period, totals in groups
        for season in ("Winter", "All")
    ]
    check("calendar_rollup", expected, meter_feed=rows * 2)


def test_year_over_year_comparisons_are_null_for_missing_months(check):
    rows = feed(
        ("2021-01-01", 2.0),
        ("2021-03-01", 0.0),
        ("2021-12-01", 1.0),
        ("2022-01-01", 3.0),
        ("2022-03-01", 5.0),
    )
    expected = [
        (2021, 1, 1, 1, 2.0, None, None, None),
        (2021, 3, 1, 1, 0.0, None, None, None),
        (2021, 12, 1, 1, 1.0, None, None, None),
        (2022, 1, 1, 1, 3.0, 1.0, 2.0, 1.5),
        (2022, 3, 1, 1, 5.0, None, 0.0, None),
    ]
    check("year_over_year_trend", expected, meter_feed=rows * 2)


def test_load_duration_curve_ranks_tied_readings_separately(check):
    rows = feed(
        *(
            (f"2021-07-0{day}", kw)
            for day, kw in ((1, 2.0), (2, 9.0), (3, 2.0), (4, 1.0), (4, 50.0))
        )
    )
    levels = [9.0] * 25 + [2.0] * 50 + [1.0] * 25
    check(
        "load_duration_curve",
        [("Summer", n, 4, kw) for n, kw in enumerate(levels, start=1)],
        meter_feed=rows,
    )


def test_upsert_keeps_latest_valid_record_and_breaks_ties_by_highest_id(check):
    def make_line(line_id: int, day: str, power: str, received_year: int) -> dict:
        return line(
            line_id, day, "00:00:00", power, received_at=at(f"{received_year}-06-01")
        )

    rows = [
        make_line(9, "1/1/2021", "1", 2021),
        make_line(2, "01/01/2021", "2", 2022),
        make_line(3, "1/01/2021", " +3e0 ", 2022),
    ]
    rows.append(make_line(4, "1/1/2021", "?", 2023))
    check(
        "upsert_deliveries",
        [(1, at("2021-01-01"), 3, 3.0, at("2022-06-01"))],
        raw_readings=rows,
    )


def test_late_reading_is_counted_once_in_event_time_month(check):
    rows = feed(("2021-12-31 22:00", 1.0), ("2021-12-31 23:00", 5.0))
    rows.append(reading(1, "2021-12-01 07:00", 3.0, received_at=at("2022-02-01")))
    expected = [
        (2021, 12, 1, 2, 4.0, 2.0, 3.0, 2022),
        (2021, 12, 0, 1, 5.0, 5.0, 5.0, 2021),
    ]
    check("refresh_monthly_totals", expected, meter_feed=rows * 2)


def test_resamples_by_clock_hour(check):
    rows = feed(
        ("2021-03-14 02:59:59", 1.0, {"voltage": 230.0}),
        ("2021-03-14 02:00", 3.0, {"voltage": nan}),
        ("2021-03-14 02:00", 99.0),
        ("2021-03-14 03:00", 7.0),
    )
    expected = [
        (1, at("2021-03-14 02:00"), 2, 2.0, 1.0, 3.0, 3.0, 1.0, 230.0),
        (1, at("2021-03-14 03:00"), 1, 7.0, 7.0, 7.0, 7.0, 7.0, None),
    ]
    check("hourly_resample", expected, meter_feed=rows)


def test_consolidation_selects_highest_priority_channel_per_timestamp(check):
    def make_upload(file_id: int, received_year: int, *lines: str) -> dict:
        content = "\n".join([HEADER, *(f"01/01/2021;{fields}" for fields in lines)])
        return {
            "file_id": file_id,
            "meter_id": 1,
            "content": content,
            "received_at": at(f"{received_year}-01-01"),
        }

    files = [
        make_upload(8, 2022, "02:00:00;9"),
        make_upload(7, 2023, "00:00:00;4", "02:00:00;?", "02:00:00;6", "02:00:00;5"),
    ]
    lines = [
        line(n, "1/1/2021", f"0{hour}:00:00", kw)
        for n, hour, kw in ((3, 0, "2"), (1, 1, "x"), (2, 1, "3"))
    ]
    expected = [
        (1, at("2021-01-01 00:00"), "feed", 1000, 1.0, 3, 3.0),
        (1, at("2021-01-01 01:00"), "logger", 2, 3.0, 1, 0.0),
        (1, at("2021-01-01 02:00"), "upload", 7, 6.0, 1, 0.0),
    ]
    readings = feed(("2021-01-01", 1.0), ("2021-01-01", 50.0))
    check(
        "consolidate_channels",
        expected,
        meter_feed=readings,
        raw_readings=lines,
        reading_files=files,
    )


def test_raw_columns_are_profiled_independently(check):
    rows = [
        line(1, "29/2/2024", "23:59:59", " -1.5e3 "),
        line(2, "29/2/2023", "24:00:00", "1,5"),
        line(3, " 1/1/2021", " ", " ? "),
        line(4, None, "00:00:60", "NaN"),
    ]
    expected = [
        ("reading_date", 4, 1, 0, 0, 2, 1),
        ("reading_time", 4, 0, 1, 0, 2, 1),
        ("global_active_power", 4, 0, 0, 1, 2, 1),
    ]
    check("raw_column_profile", expected, "null_rows < 4", raw_readings=rows)


def test_audit_counts_rejected_lines_at_first_failing_stage(check):
    rows = [
        line(1, "1/1/2021", "00:00:00", "?"),
        line(2, "1/1/2021", "00:00:00", "ERR"),
        line(4, None, None, "1"),
    ]
    rows += [line(6, "01/1/2021", "00:00:00", "1")]
    july_rows = [line(3, "1/1/2021", "00:00:00", "1"), line(5, None, None, "1")]
    rows += [row | {"received_at": at("2024-07-31")} for row in july_rows]
    expected = [
        (date(2024, 6, 1), 4, 1, 0, 1, 1, 1),
        (date(2024, 7, 1), 2, 0, 2, 0, 0, 0),
    ]
    check("cleaning_audit", expected, raw_readings=rows)


def test_conflict_and_meter_quality_reports_detect_duplicates_across_formats(check):
    rows = [
        line(2, "1/1/2021", "00:00:00", "1.5"),
        line(1, "01/01/2021", "00:00:00", "+1.500"),
    ]
    rows += [
        line(n, "1/1/2021", "01:00:00", kw) for n, kw in ((3, "1"), (4, "2"), (5, "?"))
    ]
    first_ts = at("2021-01-01 00:00")
    second_ts = at("2021-01-01 01:00")
    expected_conflicts = [
        (1, first_ts, 2, 2, 1, 1.5, 1.5, False),
        (1, second_ts, 2, 1, 3, 1.0, 2.0, True),
    ]
    check("duplicate_conflicts", expected_conflicts, raw_readings=rows)
    expected_quality = [
        (1, False, 5, 4, 2, 0.8, first_ts, second_ts),
        (2, True, 0, 0, 0, None, None, None),
    ]
    check(
        "meter_data_quality",
        expected_quality,
        raw_readings=rows,
        meters=[{"meter_id": 2}],
    )


def test_late_arrival_bucket_boundaries(check):
    received_at = at("2021-03-14 12:00")
    delays = (-1, 0, 59, 60, 3599, 3600, 86_399, 86_400)
    rows = feed(
        *(
            (received_at - timedelta(seconds=delay), nan, {"received_at": received_at})
            for delay in delays
        )
    )
    buckets = [
        ("early", 1, 1, -1.0),
        ("minute", 2, 0, 59.0),
        ("hour", 2, 0, 3599.0),
        ("day", 2, 0, 86_399.0),
    ]
    buckets += [("later", 1, 0, 86_400.0), ("no_time", 1, 0, None)]
    expected = [
        (date(2021, 3, 1), bucket, count, redeliveries, 1, max_delay)
        for bucket, count, redeliveries, max_delay in buckets
    ]
    check(
        "late_arrival_report",
        expected,
        meter_feed=[*rows, rows[0], reading(1, None, 1.0, received_at=received_at)],
    )


def test_readings_exactly_one_interval_apart_have_no_gap(check):
    timestamps = [
        at(ts)
        for ts in (
            "2021-12-31 23:58",
            "2021-12-31 23:59",
            "2022-01-01 00:01",
            "2022-01-01 00:03:01",
        )
    ]
    rows = feed(*((ts, 1.0) for ts in timestamps), ("2022-01-01 00:00", nan))
    expected = [
        (1, timestamps[1], timestamps[2], 120.0, 1),
        (1, timestamps[2], timestamps[3], 121.0, 2),
    ]
    check(
        "reading_gaps",
        expected,
        meter_feed=rows,
        meters=[{"meter_id": 1, "interval_seconds": 0}],
    )


def test_interpolates_missing_power_across_gaps_up_to_six_hours(check):
    first_ts = at("2021-01-01 22:00")
    second_ts = at("2021-01-02 04:00")
    third_ts = at("2021-01-02 10:00:01")
    rows = feed(
        (first_ts, 1.0),
        ("2021-01-02 00:00", None),
        (second_ts, nan),
        (second_ts, 4.0),
        ("2021-01-02 05:00", nan),
    )
    rows += [reading(1, third_ts, 9.0), reading(2, "2021-01-03", inf)]
    expected = [
        (1, at("2021-01-02 00:00"), first_ts, second_ts, 2.0),
        (1, at("2021-01-02 05:00"), second_ts, third_ts, None),
        (1, at("2021-01-03"), third_ts, None, None),
    ]
    check("fill_missing_power", expected, meter_feed=rows)


def test_outlier_detection_requires_twenty_readings(check):
    def make_spike_readings(count: int, meter_id: int) -> list[dict]:
        return feed(
            *((f"2021-01-{day + 1:02}", 0.0 if day else 20.0) for day in range(count)),
            meter_id=meter_id,
        )

    expected = [(1, at("2021-01-01"), 20.0, 1.0, 19 / sqrt(20))]
    check(
        "unusual_readings",
        expected,
        meter_feed=make_spike_readings(20, 1) + make_spike_readings(19, 2),
    )


def test_stuck_meter_requires_six_equal_readings_at_most_two_hours_apart(check):
    def make_constant_readings(
        count: int, interval_seconds: int, meter_id: int
    ) -> list[dict]:
        start = at("2021-01-01 20:00")
        return feed(
            *(
                (start + timedelta(seconds=interval_seconds * n), 2.0)
                for n in range(count)
            ),
            meter_id=meter_id,
        )

    rows = (
        make_constant_readings(6, 7200, 1)
        + make_constant_readings(5, 60, 2)
        + make_constant_readings(6, 7201, 3)
    )
    check(
        "stuck_meter_runs",
        [(1, at("2021-01-01 20:00"), at("2021-01-02 06:00"), 6, 2.0)],
        meter_feed=rows,
    )


def test_meter_summary_breaks_peak_ties_by_earliest_timestamp(check):
    ts_06, ts_07, ts_11 = (at(f"2021-01-01 {hour:02}:00") for hour in (6, 7, 11))
    rows = feed((ts_11, 4.0), (ts_07, 4.0), (ts_06, 1.0)) + feed(
        (ts_07, 2.0), meter_id=2
    )
    expected = [
        (1, 3, ts_06, ts_11, 3.0, 1.0, 4.0, sqrt(3), ts_07, 4.0, 2.5),
        (2, 1, ts_07, ts_07, 2.0, 2.0, 2.0, None, ts_07, 2.0, None),
    ]
    check("meter_summary", expected, meter_feed=rows)


def test_daily_energy_uses_time_to_next_reading_capped_at_one_interval(check):
    rows = feed(
        ("2021-01-01 22:00", 2.0), ("2021-01-01 23:45", 4.0), ("2021-01-02 00:15", -1.0)
    )
    expected = [
        (1, date(2021, 1, 1), 2, 5400.0, 4.0, 2.0),
        (1, date(2021, 1, 2), 1, 3600.0, -1.0, 0.0),
    ]
    check(
        "daily_energy",
        expected,
        meter_feed=rows,
        meters=[{"meter_id": 1, "interval_seconds": 3600}],
    )


def test_rolling_window_excludes_reading_exactly_one_day_earlier(check):
    timestamps = [
        at("2021-03-13 12:00"),
        at("2021-03-14 11:59:59"),
        at("2021-03-14 12:00"),
    ]
    expected = [
        (1, timestamps[0], 1.0, 1, 1.0),
        (1, timestamps[1], 3.0, 2, 2.0),
        (1, timestamps[2], 7.0, 2, 5.0),
    ]
    check(
        "rolling_power",
        expected,
        meter_feed=feed(*zip(timestamps, (1.0, 3.0, 7.0), strict=True)),
    )


def test_high_load_episodes_allow_one_hour_gaps_and_ignore_invalid_rows(check):
    timestamps = [
        at(f"2021-01-0{time}")
        for time in (
            "1 23:30",
            "2 00:00",
            "2 00:30",
            "2 01:30:01",
            "2 01:31",
            "2 01:32",
        )
    ]
    rows = feed(*zip(timestamps, (4.0, nan, 6.0, 7.0, 3.0, 8.0), strict=True))
    expected = [(1, timestamps[0], timestamps[2], 2, 5.0, 6.0)]
    expected += [
        (1, timestamps[3], timestamps[3], 1, 7.0, 7.0),
        (1, timestamps[5], timestamps[5], 1, 8.0, 8.0),
    ]
    check(
        "high_load_episodes",
        expected,
        meter_feed=rows,
        meters=[{"meter_id": 1, "contract_kw": 3.0}],
    )


def test_voltages_at_limits_are_not_excursions(check):
    rows = feed(
        (
            "2021-01-01",
            3.0,
            {"voltage": 207.0, "global_reactive_power": 4.0, "global_intensity": 9.0},
        ),
        (
            "2021-01-02",
            -1.0,
            {"voltage": 253.0, "global_reactive_power": 5.0, "global_intensity": inf},
        ),
        ("2021-01-03", 1.0, {"voltage": 206.5}),
        ("2021-01-04", 1.0, {"voltage": 253.5}),
        ("2021-02-01", 1.0, {"voltage": nan}),
    )
    expected = [(1, 2021, 1, 4, 206.5, 230.0, 253.5, 1, 1, 9.0, 0.6)]
    expected += [(1, 2021, 2, 0, None, None, None, 0, 0, None, None)]
    check("supply_quality", expected, meter_feed=rows)


def test_sub_meters_are_aggregated_independently(check):
    rows = [
        line(
            1,
            "1/1/2021",
            "05:00:00",
            "1",
            sub_metering_1="250",
            sub_metering_2=" 7.5e2",
            sub_metering_3="?",
        )
    ]
    rows.append(line(2, "1/1/2021", "06:00:00", "1", sub_metering_1="0"))
    expected = [(5, 1, 1, 0.25, 0.25), (5, 2, 1, 0.75, 0.75), (5, 3, 0, 0.0, 0.0)]
    expected += [(6, 1, 1, 0.0, None), (6, 2, 0, 0.0, None), (6, 3, 0, 0.0, None)]
    check("sub_meter_breakdown", expected, raw_readings=rows)


def test_dwelling_profiles_weight_households_equally(check):
    rows = feed(("2021-01-02 08:00", 1.0), ("2021-01-03 08:30", 3.0)) + feed(
        ("2021-01-02 08:00", 8.0), meter_id=2
    )
    rows += feed(("2021-01-04 08:00", 1.0), meter_id=3)
    meters = [
        {"meter_id": 1, "dwelling": " FLAT "},
        {"meter_id": 2, "dwelling": "flat"},
    ]
    expected = [("flat", True, 8, 2, 5.0), ("unknown", False, 8, 1, 1.0)]
    check("dwelling_profiles", expected, meter_feed=rows, meters=meters)


def test_top_peak_meters_breaks_six_decimal_ties_by_lowest_meter_id(check):
    rows = [
        reading(n, "2021-01-01 18:00", 1 + n / 1e8, meter_id=n) for n in range(1, 12)
    ]
    rows.append(reading(99, "2021-01-01 17:59:59", 50.0, meter_id=11))
    check(
        "top_peak_meters",
        [("unknown", n, n, 1, 1 + n / 1e8) for n in range(1, 11)],
        meter_feed=rows,
    )


def test_district_peak_demand_breaks_ties_by_earliest_hour(check):
    rows = feed(
        ("2021-01-01 08:10", 1.0), ("2021-01-01 08:50", 3.0), ("2021-01-09 19:00", 5.0)
    )
    rows += feed(("2021-01-01 08:00", 3.0), meter_id=2)
    meters = [{"meter_id": 1, "district": "Süd "}, {"meter_id": 2, "district": "SÜD"}]
    expected = [("süd", 2021, 1, at("2021-01-01 08:00"), 5.0, 2, 8.0)]
    check("district_peak_demand", expected, meter_feed=rows, meters=meters)


def test_scaling_and_correlations_with_constant_features(check):
    constant_features = {"global_reactive_power": 0.1, "global_intensity": 2.0}
    powers = (1.0, 3.0, 2.0)
    rows = feed(
        *(
            (f"2021-01-01 0{2 * n}:00", kw, constant_features | {"voltage": 230.0 - n})
            for n, kw in enumerate(powers)
        )
    )
    expected_scaled = [
        (1000 + n, kw, n - 1.0, 0.0, 0.0, 0.0, 0.0) for n, kw in enumerate(powers)
    ]
    check("standardize_features", expected_scaled, meter_feed=rows)
    power_col = "global_active_power"
    expected_correlations = [
        (power_col, "hour", 3, 0.5),
        (power_col, "voltage", 3, -0.5),
        ("hour", "voltage", 3, -1.0),
    ]
    check(
        "feature_correlations",
        expected_correlations,
        "correlation IS NOT NULL",
        meter_feed=rows + SUNDAY_FEED,
    )


def test_error_metrics_for_latest_and_all_models(check):
    models = [
        HOUR_MODEL,
        saved_model(1, "2020-01-01", 3.0),
        saved_model(9, "2019-01-01", nan),
    ]
    rows = feed(("2021-01-01 02:00", 5.0), ("2022-01-01 02:30", 1.0)) + INVALID_READINGS
    inputs = {"meter_feed": rows, "saved_models": models}
    check(
        "evaluate_saved_models",
        [(1, 2, 2.0, 2.0, 0.0, 1.0, 5.0), (2, 2, sqrt(5), 2.0, -0.25, 1.0, 5.0)],
        **inputs,
    )
    check("residual_profile", [(1, 2, 2, 3.0, 1.0, 2.0, sqrt(5))], **inputs)
    expected_forecast = [
        (1, n, at("2022-01-01 02:00") + timedelta(hours=n), (2 + n) % 24 + 1.0)
        for n in range(1, 169)
    ]
    check("week_ahead_forecast", expected_forecast, **inputs)


def test_prediction_density_bins_round_down(check):
    rows = feed(*(("2021-01-01 01:00", kw) for kw in (-0.01, 0.0, 0.124, 0.125, 1e30)))
    check(
        "prediction_density",
        [(-1, 8, 1), (0, 8, 2), (1, 8, 1)],
        meter_feed=rows,
        saved_models=[HOUR_MODEL],
    )


def test_model_is_effective_from_saved_at_timestamp(check):
    models = [
        saved_model(5, "2021-01-10", 1.0),
        saved_model(2, "2021-01-20", 7.0),
        saved_model(3, "2021-01-20", 4.0),
    ]
    rows = feed(("2021-01-09 23:59:59", 3.0), ("2021-01-10", 3.0), ("2021-01-20", 3.0))
    expected = [(2021, 1, 5, 1, 2.0, 2.0, 2.0), (2021, 1, 3, 1, -1.0, 1.0, 1.0)]
    check("model_drift_by_month", expected, meter_feed=rows, saved_models=models)


def test_evaluates_only_forecasts_issued_before_target_time(check):
    target_at = "2021-01-02"
    forecasts = [
        forecast(1, "a", target_at, 9.0, "2021-01-01"),
        forecast(2, "a", target_at, 1.0, "2021-01-01"),
    ]
    forecasts += [
        forecast(3, "a", target_at, 3.0, target_at),
        forecast(4, "A", "2021-01-03", 1.0, "2021-01-01"),
    ]
    inputs = {
        "issued_forecasts": forecasts,
        "meter_feed": feed((target_at, 3.0), (target_at, 4.0)) * 2,
    }
    check(
        "forecast_accuracy",
        [("a", 1, 1, 2.0, 2.0, 2.0, None), ("A", 1, 0, None, None, None, None)],
        **inputs,
    )
    errors = [(1, 1000, -6.0), (1, 1001, -5.0), (2, 1000, 2.0), (2, 1001, 3.0)]
    check(
        "stream_forecast_errors",
        [
            (forecast_id, reading_id, "a", 1, at(target_at), kw)
            for forecast_id, reading_id, kw in errors
        ],
        **inputs,
    )


def test_streaming_file_intake_counts_per_meter(check):
    valid_content = f"\N{BYTE ORDER MARK}{HEADER}\r\n1/1/2021;00:00:00;1\r\n  \r\nshort"
    contents = [valid_content, valid_content, HEADER, None, HEADER.lower() + "\nx"]
    files = [
        {
            "file_id": n,
            "meter_id": 1 + n // 4,
            "content": content,
            "received_at": at(f"2021-01-0{n + 1}"),
        }
        for n, content in enumerate(contents)
    ]
    check(
        "stream_file_intake",
        [(1, 2, 2, 4, at("2021-01-04")), (2, 0, 1, 0, at("2021-01-05"))],
        reading_files=files,
    )
