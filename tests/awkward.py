"""Small input tables with a high proportion of invalid values and edge cases.

All data here, including the corrupted text, is synthetic test data.
"""

from __future__ import annotations

import random
from datetime import timedelta
from math import inf, nan

from tests.rows import HEADER, at, line, reading, saved_model

SKEWED_METER_ID = 1

# Timestamps near DST transitions, day, month and year boundaries, a leap day, and before the Unix epoch.
START_TIMES = [
    at("2021-03-14 00:30"),
    at("2021-11-07 00:00"),
    at("2021-12-31 21:00"),
    at("2022-03-13 01:45"),
    at("2022-08-31 17:00"),
    at("2024-02-28 22:00"),
    at("1969-12-31 19:00"),
]

# Intervals at, just below and just above the thresholds that the jobs use.
TICK = timedelta(microseconds=1)
INTERVAL_THRESHOLDS = [
    timedelta(minutes=minutes) for minutes in (1, 15, 60, 120, 360, 1440)
]
BOUNDARY_INTERVALS = [
    threshold + offset
    for threshold in INTERVAL_THRESHOLDS
    for offset in (-TICK, 0 * TICK, TICK)
]
BOUNDARY_INTERVALS += [TICK, timedelta(days=3)] + INTERVAL_THRESHOLDS[1:3] * 20

NON_FINITE_VALUES = [None, nan, inf, -inf]
VALID_NUMBER_STRINGS = [
    "1.5",
    "+1.500",
    " 2.25 ",
    "-0.5",
    "0",
    "3.",
    ".75",
    "2.5E-1",
    "4e0",
]
INVALID_NUMBER_STRINGS = [
    None,
    "",
    "  ",
    "?",
    " ? ",
    "NaN",
    "ERR",
    "1,5",
    "2 kW",
    "1e999",
    "1d",
    "1\n",
    "\t1",
]
VALID_DATE_STRINGS = [
    "1/1/2021",
    "01/01/2021",
    "01/1/2021",
    "1/01/2021",
    "14/3/2021",
    "29/2/2024",
]
INVALID_DATE_STRINGS = [
    None,
    "",
    "?",
    "29/2/2023",
    "1/13/2021",
    "1/1/21",
    "2021-01-01",
    " 1/1/2021",
]
VALID_TIME_STRINGS = [
    "00:00:00",
    "02:30:00",
    "06:59:59",
    "07:00:00",
    "10:59:59",
    "22:00:00",
    "23:59:59",
]
INVALID_TIME_STRINGS = [
    None,
    "",
    "24:00:00",
    "12:00:60",
    "7:00:00",
    "12:00",
    "12:00:00 ",
]
REMARKS = [None, None, 'a; "b" \\ c', "two\nlines", "Zähler 再送"]


def _sample_with_edge_cases(rng: random.Random, typical_values: list, edge_cases: list):
    return rng.choice(typical_values if rng.random() < 0.8 else edge_cases)


def _generate_raw_readings(rng: random.Random) -> list[dict]:
    numeric_cols = (
        "global_reactive_power",
        "voltage",
        "global_intensity",
        "sub_metering_1",
    )
    ids = rng.sample(range(-50, 2000), 900)
    rows = [
        line(
            line_id,
            _sample_with_edge_cases(rng, VALID_DATE_STRINGS, INVALID_DATE_STRINGS),
            _sample_with_edge_cases(rng, VALID_TIME_STRINGS, INVALID_TIME_STRINGS),
            _sample_with_edge_cases(rng, VALID_NUMBER_STRINGS, INVALID_NUMBER_STRINGS),
            meter_id=rng.choice([1, 2, 3, 4, 5, 6, 7, 99]),
            received_at=rng.choice(START_TIMES[:6]),
            remark=rng.choice(REMARKS),
            sub_metering_2="?",
            sub_metering_3=rng.choice(["0", "17"]),
            **{
                name: _sample_with_edge_cases(
                    rng, VALID_NUMBER_STRINGS, INVALID_NUMBER_STRINGS
                )
                for name in numeric_cols
            },
        )
        for line_id in ids
    ]
    skewed_key = {
        "meter_id": SKEWED_METER_ID,
        "reading_date": "1/1/2021",
        "reading_time": "00:00:00",
    }
    return [row | skewed_key for row in rows[:300]] + rows[300:]


def _generate_meter_feed(rng: random.Random) -> list[dict]:
    reading_keys = [(8, START_TIMES[0]), (9, None), (1, None)]
    for meter_id in (1, 2, 3, 4, 5, 6, 7, 99):
        for read_at in (
            START_TIMES if meter_id == SKEWED_METER_ID else rng.sample(START_TIMES, 2)
        ):
            for _ in range(70):
                read_at += rng.choice(BOUNDARY_INTERVALS)
                reading_keys += [(meter_id, read_at)] * rng.choice([1] * 9 + [3])
    ids = rng.sample(range(-100, 10_000), len(reading_keys))

    def sample_measurement(low: float, high: float) -> float | None:
        return _sample_with_edge_cases(
            rng,
            [round(rng.uniform(low, high), 2)],
            [low, high, 0.0, *NON_FINITE_VALUES],
        )

    def sample_power(meter_id: int, is_evening: bool) -> float | None:
        if meter_id in (7, 8):
            return 0.1
        return (
            40.0
            if rng.random() < 0.01
            else sample_measurement(-0.5, 6.0 if is_evening else 3.0)
        )

    rows = [
        reading(
            reading_id,
            read_at,
            sample_power(meter_id, read_at is not None and read_at.hour >= 18),
            meter_id=meter_id,
            global_reactive_power=sample_measurement(-0.2, 0.5),
            voltage=(
                sample_measurement(207.0, 253.0)
                if rng.random() < 0.9
                else sample_measurement(190.0, 270.0)
            ),
            global_intensity=sample_measurement(0.0, 30.0),
            received_at=(read_at or START_TIMES[0])
            + rng.choice([-TICK, timedelta(days=400), *BOUNDARY_INTERVALS]),
        )
        for reading_id, (meter_id, read_at) in zip(ids, reading_keys, strict=True)
    ]
    retry_duplicates = [reading(10_001, "2021-03-14 02:15", 3.5)] * 900
    rows += rng.sample(rows, 60) + retry_duplicates
    return rng.sample(rows, len(rows))


def _generate_corrections(rng: random.Random, feed: list[dict]) -> list[dict]:
    targets = rng.sample(feed, 60) + [
        reading(0, "2030-05-05", None),
        reading(0, None, None),
    ]
    rows = [
        {
            "correction_id": correction_id,
            "meter_id": target["meter_id"],
            "read_at": target["read_at"],
            "change_kind": _sample_with_edge_cases(
                rng, ["replace", " REPLACE ", "Delete"], [None, "", "hold"]
            ),
            "global_active_power": _sample_with_edge_cases(
                rng, [rng.uniform(-1, 5)], NON_FINITE_VALUES
            ),
            "issued_at": rng.choice(START_TIMES[:3]),
        }
        for correction_id, target in enumerate(rng.choices(targets, k=200))
    ]
    return rows + rng.sample(rows, 20)


def _generate_forecasts(rng: random.Random, feed: list[dict]) -> list[dict]:
    targets = rng.sample([row for row in feed if row["read_at"]], 80)
    constant_power_rows = [row for row in feed if row["meter_id"] == 7][:5]
    forecasters = ["north", "North ", "south"]
    forecaster_targets = [
        (rng.choice(forecasters), row) for row in rng.choices(targets, k=300)
    ]
    forecaster_targets += [("stuck only", row) for row in constant_power_rows]
    forecaster_targets += [("unmatched", reading(0, "2030-05-05", 0))] * 5
    return [
        {
            "forecast_id": forecast_id,
            "forecaster": forecaster,
            "meter_id": target["meter_id"],
            "target_at": target["read_at"],
            "forecast_kw": _sample_with_edge_cases(
                rng, [rng.uniform(0, 4)], NON_FINITE_VALUES
            ),
            "issued_at": target["read_at"]
            - _sample_with_edge_cases(
                rng, [TICK, INTERVAL_THRESHOLDS[-1]], [0 * TICK, -TICK]
            ),
        }
        for forecast_id, (forecaster, target) in enumerate(forecaster_targets)
    ]


def _generate_reading_files(rng: random.Random) -> list[dict]:
    data_line = "1/1/2021;00:00:00; 1.5 ;?;230.1;6.2;0;1;17"
    contents = [
        None,
        "",
        " \n\r\n",
        "\N{BYTE ORDER MARK}",
        HEADER,
        f"{HEADER}\n{data_line}",
        f"\N{BYTE ORDER MARK}{HEADER}\r\n{data_line}\r\n\r\n{data_line}\r\n",
        f"\n  \n{HEADER}\n{data_line};surplus\n1/1/2021;00:01:00\n;;;;;;;;\n{HEADER}\n\t\n",
        f'{HEADER};Voltage;Firmware\n{data_line};999;"v;2"\r',
        f"{';'.join(reversed(HEADER.split(';')[:6]))}\n{data_line}",
        f"{HEADER.lower()}\n{data_line}",
        f"{HEADER.replace(';', ',')}\n{data_line}",
        f"{HEADER.replace('Time', 'Time ').replace('Voltage;', '')}\n{data_line}",
        f"\n\N{BYTE ORDER MARK}{HEADER}\n{data_line}",
    ]
    return [
        {
            "file_id": file_id,
            "meter_id": rng.randrange(8),
            "file_name": "upload.txt",
            "content": content,
            "received_at": rng.choice(START_TIMES),
        }
        for file_id, content in enumerate(contents * 2)
    ]


def _generate_meters() -> list[dict]:
    fields = ("meter_id", "district", "dwelling", "interval_seconds", "contract_kw")
    rows = [
        (1, "Pré-Été", "flat", 900, 0.5),
        (2, " PRÉ-ÉTÉ ", " FLAT", 3600, 3.0),
        (3, None, None, None, None),
        (4, "", "  ", 0, nan),
        (5, "unknown", "terrace", -60, -inf),
        (6, "Hill", "terrace", 2**31 - 1, -1.0),
        (7, "hill", "farmhouse", 60, 0.1),
        (50, "Silent", "flat", 60, 3.0),
    ]
    return [dict(zip(fields, row, strict=True)) for row in rows]


def _saved_models() -> list[dict]:
    hour_term = ("hour", 11.3, 6.9, 0.21)
    peak_term = ("is_peak_hour", 0.37, 0.48, 0.33)
    invalid_terms = [
        None,
        (None, 1.0, 1.0, 1.0),
        ("voltage", 230.0, 3.0, 1.0),
        ("Hour", 1.0, 1.0, 1.0),
        ("year", 2021.0, 0.0, 5.0),
        ("month", nan, 3.0, 1.0),
        ("month", 6.0, inf, 1.0),
        ("month", 6.0, 3.0, None),
    ]
    return [
        saved_model(1, "2021-03-14 02:15", 1.01),
        saved_model(9, "2021-12-31 23:00", nan, hour_term),
        saved_model(3, "2022-03-13 02:30", 0.9, hour_term, peak_term),
        saved_model(
            4,
            "2022-03-13 02:30",
            -0.11,
            peak_term,
            *invalid_terms,
            hour_term,
            ("hour", 3.1, -2.7, 0.07),
        ),
    ]


def tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all input tables, keyed by table name."""
    rng = random.Random(7)
    feed = _generate_meter_feed(rng)
    return {
        "raw_readings": _generate_raw_readings(rng),
        "reading_files": _generate_reading_files(rng),
        "meter_feed": feed,
        "reading_corrections": _generate_corrections(rng, feed),
        "issued_forecasts": _generate_forecasts(rng, feed),
        "meters": _generate_meters(),
        "saved_models": _saved_models(),
    }
