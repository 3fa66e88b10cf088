"""Approximate aggregates, samples and train/test splits stay within their stated error bounds."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from loadlens.columns import MEASURES, POWER
from loadlens.operators.distribution import compute_histogram
from loadlens.operators.sampling import Holdout, get_earliest_readings, sample_readings
from loadlens.plans import households, profiles, training
from tests import awkward
from tests.brute_force import query_shared_input
from tests.rows import at, make_input_df, reading, values


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(actual, probabilities, population, relative_error: float) -> None:
    sorted_values = np.sort(population)
    rank_tolerance = relative_error * len(sorted_values) + 1
    assert list(actual) == sorted(actual)
    for value, probability in zip(actual, probabilities, strict=True):
        min_rank = sorted_values.searchsorted(value) + 1
        max_rank = sorted_values.searchsorted(value, "right")
        assert min_rank <= max_rank, "not one of the values"
        assert (
            min_rank - rank_tolerance
            <= probability * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_measure_summary(spark, data_dir):
    feed = query_shared_input(data_dir, "meter_feed")
    summary = profiles.measure_summary(spark, data_dir).collect()
    assert [row.measure for row in summary] == list(MEASURES)
    for row in summary:
        finite_values = feed[row.measure][np.isfinite(feed[row.measure])]
        exact_stats = (row.readings, row.mean, row.stddev, row.min_value, row.max_value)
        assert exact_stats == pytest.approx(
            tuple(finite_values.agg(["count", "mean", "std", "min", "max"]))
        )
        assert_quantiles(
            [row.p25, row.p50, row.p75], [0.25, 0.5, 0.75], finite_values, 0.001
        )


def test_measure_summary_on_empty_input(spark, empty_dir):
    summary = profiles.measure_summary(spark, empty_dir).collect()
    assert [tuple(row) for row in summary] == [
        (name, 0, *[None] * 7) for name in MEASURES
    ]


@pytest.mark.parametrize(
    ("job", "keys", "shares"),
    [
        (profiles.approx_hourly_bands, ["season", "hour"], [0.05, 0.5, 0.95]),
        (households.approx_base_load, ["meter_id", "year"], [0.1, 0.99]),
    ],
)
def test_grouped_quantiles(spark, data_dir, job, keys, shares):
    groups = dict(list(query_shared_input(data_dir, "usable").groupby(keys).power))
    actual = job(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        assert row.readings == len(groups[row[:2]])
        assert_quantiles(row[3:], shares, groups[row[:2]], 0.005)


def test_active_meters(spark, data_dir):
    rows = query_shared_input(data_dir, "usable").assign(
        clock_hour=lambda df: df.read_at.dt.floor("h")
    )
    rows_by_period = {"All": rows}
    for date_format in ("%Y", "%Y-%m"):
        rows_by_period |= dict(
            list(rows.groupby(rows.read_at.dt.strftime(date_format)))
        )
    actual = profiles.approx_active_meters(spark, data_dir).collect()
    assert sorted(row.period for row in actual) == sorted(rows_by_period)
    for row in actual:
        period_rows = rows_by_period[row.period]
        exact_counts = (
            period_rows.meter_id.nunique(),
            len(period_rows.groupby(["meter_id", "clock_hour"])),
        )
        assert row.readings == len(period_rows)
        assert (row.meters, row.meter_hours) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


@pytest.mark.parametrize(
    "job",
    [
        profiles.approx_active_meters,
        profiles.approx_hourly_bands,
        profiles.distribution_sample,
        households.approx_base_load,
        training.train_test_split,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_sample_matches_population_distribution(spark, data_dir):
    rows = query_shared_input(data_dir, "by_id")
    actual = (
        profiles.distribution_sample(spark, data_dir)
        .toPandas()
        .sort_values("reading_id")
    )
    sample = rows.merge(actual, on=["reading_id", POWER], validate="1:1")
    assert len(sample) == min(5000, len(rows))
    assert list(actual.position) == list(range(1, len(sample) + 1))
    for column in ("power", "read_at"):
        ecdfs = [
            np.sort(df[column]).searchsorted(rows[column], "right") / len(df)
            for df in (sample, rows)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.04


def test_sample_ignores_duplicates_and_row_order(spark):
    unique_rows = [reading(n, "2023-01-01", 1.0) for n in range(40)]
    rows_with_duplicates = unique_rows[::-1] + unique_rows[:1] * 5000

    def get_sampled_ids(rows):
        return values(
            sample_readings(make_input_df(spark, "meter_feed", rows), count=10),
            "reading_id",
        )

    assert len(set(get_sampled_ids(rows_with_duplicates))) == 10
    assert get_sampled_ids(rows_with_duplicates) == get_sampled_ids(unique_rows)


def test_earliest_readings_are_deduplicated(spark):
    feed = [
        reading(9 - n, at("2023-01-01") + n // 2 * timedelta(days=1), 1.0)
        for n in range(9)
    ]
    earliest_df = get_earliest_readings(
        make_input_df(spark, "meter_feed", feed + feed[:1] * 50), count=3
    )
    assert [row.reading_id for row in earliest_df.collect()] == [8, 9, 6]


def test_split_is_uniform_and_grouped_by_meter_and_timestamp(spark, data_dir):
    split = training.train_test_split(spark, data_dir).toPandas()
    assert sorted(split.reading_id) == sorted(
        query_shared_input(data_dir, "by_id").reading_id
    )
    assignments = split.drop(columns="reading_id").drop_duplicates()
    assert not assignments.duplicated(["meter_id", "read_at"]).any()
    timestamps = assignments.read_at.dt
    for key in (pd.Series(0, assignments.index), timestamps.year, timestamps.hour):
        for _, labels in assignments.split.groupby(key):
            assert (
                abs((labels == "test").sum() - len(labels) / 5)
                <= 2 * len(labels) ** 0.5 + 1
            )


def test_split_is_stable_across_input_and_time_zone_changes(
    spark, configure, awkward_dir, tables
):
    full_split = dict(
        values(training.train_test_split(spark, awkward_dir), "reading_id", "split")
    )
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    subset_dir = tables(meter_feed=awkward.tables()["meter_feed"][:500][::-1])
    subset_split = dict(
        values(training.train_test_split(spark, subset_dir), "reading_id", "split")
    )
    assert subset_split and subset_split.items() <= full_split.items()


def test_holdout_rejects_test_share_of_one():
    with pytest.raises(ValueError, match="test_share"):
        Holdout(test_share=1)


def test_histogram_of_constant_values_has_one_bin(spark):
    feed_df = make_input_df(
        spark, "meter_feed", [reading(n, "2023-01-01", 2.5) for n in range(3)]
    )
    assert [tuple(row) for row in compute_histogram(feed_df).collect()] == [
        (0, 2.5, 2.5, 3)
    ]
