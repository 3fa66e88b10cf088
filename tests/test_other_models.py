"""Test the robust, nonlinear, hourly and clustering models against brute force or on holdout data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from loadlens.columns import FEATURES, POWER
from loadlens.models import spark_ml
from loadlens.plans import training
from loadlens.plans.inputs import load_unique_readings_by_time
from loadlens.sources.outputs import OutputPaths
from tests import awkward
from tests.brute_force import (
    fit_huber_coefficients,
    huber_loss,
    min_clustering_cost,
    metrics,
    rmse,
    query_shared_input,
    scaled,
    add_intercept,
)
from tests.compare import assert_same_rows
from tests.files import read_json_rows
from tests.rows import at, reading, values

HOUR = timedelta(hours=1)


def hourly(powers, meter_id: int = 1, start: str = "2023-12-28") -> list[dict]:
    return [
        reading(
            meter_id * 10_000 + n, at(start) + n * HOUR, float(power), meter_id=meter_id
        )
        for n, power in enumerate(powers)
    ]


ROBUST_FEEDS = {
    "one row": hourly([2.5]),
    "constant power": hourly([0.1] * 30),
    "exact line": hourly(range(24)),
    "mostly outliers": hourly(np.random.default_rng(1).normal(0, 200, 60)),
    "awkward": awkward.tables()["meter_feed"],
}


@pytest.mark.parametrize("case", ROBUST_FEEDS)
def test_robust_fit_minimises_huber_loss(spark, tables, case):
    data_dir = tables(meter_feed=ROBUST_FEEDS[case])
    rows = query_shared_input(data_dir, "usable")
    design_matrix = add_intercept(scaled(rows, rows))
    power = rows.power.to_numpy()
    terms = training.robust_power_fit(spark, data_dir).toPandas().set_index("term")
    weights = terms.weight[["intercept", *FEATURES]].to_numpy()
    loss = huber_loss(power - design_matrix @ weights)
    assert list(terms.loss) == pytest.approx([loss] * 6)
    assert set(terms.readings) == {len(rows)}
    min_loss = huber_loss(
        power - design_matrix @ fit_huber_coefficients(design_matrix, power)
    )
    assert loss <= min_loss * (1 + 1e-6) + 1e-18
    assert not weights[~design_matrix.any(axis=0)].any()


def test_robust_fit_is_insensitive_to_outlier_magnitude(spark, tables):
    def fit_weights(outlier: float) -> list[float]:
        feed = hourly([outlier] + [1 + hour % 24 / 10 for hour in range(120)])
        return values(
            training.robust_power_fit(spark, tables(meter_feed=feed)), "weight"
        )

    assert fit_weights(1e200) == pytest.approx(fit_weights(50.0), abs=1e-4)


@pytest.mark.parametrize(
    "job",
    [
        training.robust_power_fit,
        training.meter_models,
        training.next_day_forecast,
        training.lagged_hourly_model,
        training.load_shape_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_nonlinear_model_outperforms_linear_baseline(spark, request, out_dir, folder):
    data_dir = request.getfixturevalue(folder)
    scored_df = training.nonlinear_power_model(spark, data_dir, out_dir)
    rows = query_shared_input(data_dir, "by_time").merge(
        scored_df.toPandas(), how="outer", validate="1:1"
    )
    train = rows[~rows.is_test]
    test = rows[rows.is_test]
    linear_weights = np.linalg.lstsq(add_intercept(scaled(train, train)), train.power)[
        0
    ]
    for split in (train, test):
        linear_rmse = rmse(
            split.power - add_intercept(scaled(split, train)) @ linear_weights
        )
        assert rmse(split.power - split.prediction) <= 0.99 * linear_rmse
    assert (rows.groupby(list(FEATURES)).prediction.nunique() == 1).all()
    saved_metrics = read_json_rows(out_dir, "curves", "metrics")
    assert saved_metrics == [pytest.approx(metrics(test.power, test.prediction))]

    reloaded_model = spark_ml.load(spark, OutputPaths(out_dir).path("curves", "model"))
    rescored_df = reloaded_model.transform(
        load_unique_readings_by_time(spark, data_dir)
    )
    assert_same_rows(
        *(df.select("reading_id", "prediction") for df in (rescored_df, scored_df))
    )


def test_holdout_labels_do_not_leak_into_nonlinear_model(spark, awkward_dir, tables):
    scored_df = training.nonlinear_power_model(spark, awkward_dir)
    test_ids = set(values(scored_df.where("is_test"), "reading_id"))
    feed = [
        row | {POWER: 99.0} if row["reading_id"] in test_ids else row
        for row in awkward.tables()["meter_feed"]
    ]
    rescored_df = training.nonlinear_power_model(spark, tables(meter_feed=feed))
    assert_same_rows(rescored_df.drop(POWER), scored_df.drop(POWER))


def expected_next_day(loads: pd.DataFrame) -> list[tuple]:
    expected = []
    for meter_id, meter_loads in loads.groupby("meter_id"):
        is_history = meter_loads.hour_start <= meter_loads.hour_start.max() - 24 * HOUR
        history = meter_loads[is_history]
        for _, hour_start, load_kw in meter_loads[
            ~is_history & (len(history) >= 48)
        ].itertuples(index=False):
            hour_window = history[
                ((history.hour_start.dt.hour - hour_start.hour) % 24).isin([23, 0, 1])
            ]
            forecast = (
                hour_window.load_kw.median()
                if len(hour_window)
                else history.load_kw.mean()
            )
            expected.append(
                (meter_id, hour_start, load_kw, history.load_kw.mean(), forecast)
            )
    return sorted(expected)


def test_next_day_forecast_uses_only_historical_loads(spark, tables):
    noon_readings = [
        reading(n, at("2023-01-01 12:00") + 24 * n * HOUR, n % 3) for n in range(50)
    ]
    feed = [
        *(
            row | {"meter_id": 20}
            for row in noon_readings + [reading(50, "2023-02-20 03:00", 7.0)]
        ),
        *hourly(range(72), meter_id=21),
        *hourly(range(71), meter_id=22),
        *(
            row | {"reading_id": -row["reading_id"] - 200}
            for row in awkward.tables()["meter_feed"]
        ),
    ]
    data_dir = tables(meter_feed=feed)
    expected = expected_next_day(query_shared_input(data_dir, "loads"))
    actual = sorted(training.next_day_forecast(spark, data_dir).collect())
    assert {20, 21} == {row.meter_id for row in actual} & {20, 21, 22}
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row[2:] for row in actual], [row[2:] for row in expected]
    )


def test_next_day_forecast_outperforms_mean_baseline(spark, medium_dir):
    rows = training.next_day_forecast(spark, medium_dir).toPandas()
    mae = rows[["forecast_kw", "baseline_kw"]].sub(rows.actual_kw, axis=0).abs().mean()
    assert mae.forecast_kw <= 0.8 * mae.baseline_kw


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_lagged_model_matches_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    loads = examples = query_shared_input(data_dir, "loads")
    for lag_hours in (1, 24):
        lagged = loads.assign(hour_start=loads.hour_start + lag_hours * HOUR)
        examples = examples.merge(
            lagged.rename(columns={"load_kw": f"lag_{lag_hours}"})
        )
    hour = examples.hour_start.dt.hour
    year = examples.hour_start.dt.year
    examples["peak"] = (hour.between(7, 10) | hour.between(18, 22)).astype(float)
    train = examples[year < year.max()]
    test = examples[year == year.max()]
    feature_cols = ["lag_1", "lag_24", "peak"]
    weights = np.linalg.lstsq(add_intercept(train[feature_cols]), train.load_kw)[0]
    test_rmse = rmse(test.load_kw - add_intercept(test[feature_cols]) @ weights)
    expected = (
        len(train),
        len(test),
        *weights,
        test_rmse,
        rmse(test.load_kw - test.lag_1),
    )
    (actual,) = training.lagged_hourly_model(spark, data_dir).collect()
    assert tuple(actual) == pytest.approx(expected)


@pytest.mark.parametrize(
    "feed",
    [
        hourly([0.1] * 200),
        hourly(range(200)),
        hourly(np.arange(200) % 7, start="2023-01-01"),
    ],
    ids=["constant", "collinear lags", "one year"],
)
def test_lagged_model_returns_no_rows_without_unique_solution(spark, tables, feed):
    assert training.lagged_hourly_model(spark, tables(meter_feed=feed)).isEmpty()


def compute_load_shapes(data_dir: str) -> tuple[pd.Series, pd.DataFrame]:
    curves = (
        query_shared_input(data_dir, "by_time")
        .pivot_table("power", "meter_id", "hour")
        .dropna()
    )
    mean_loads = curves.mean(axis=1)
    return mean_loads[mean_loads > 0], curves.div(mean_loads, axis=0)[mean_loads > 0]


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_clustering_converges_to_near_optimal_solution(spark, request, out_dir, folder):
    data_dir = request.getfixturevalue(folder)
    mean_loads, shapes = compute_load_shapes(data_dir)
    actual = training.load_shape_clusters(spark, data_dir, out_dir).toPandas()
    actual = actual.set_index("meter_id").sort_index()
    assert list(actual.index) == list(shapes.index)
    assert list(actual.cluster.unique()) == [0, 1, 2, 3]
    np.testing.assert_allclose(actual.level_kw, mean_loads)

    centroids = shapes.groupby(actual.cluster).mean().to_numpy()
    squared_distances = ((shapes.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        actual.distance, squared_distances.min(axis=1), atol=1e-12
    )
    stored_df = spark.read.parquet(OutputPaths(out_dir).path("cluster_shapes"))
    stored_centroids = [
        shape for _, shape in values(stored_df, "cluster", "mean_shape")
    ]
    np.testing.assert_allclose(stored_centroids, centroids)
    if folder == "small_dir":
        assert actual.distance.sum() <= 1.5 * min_clustering_cost(shapes.to_numpy(), 4)


def test_clustering_is_deterministic(spark, medium_dir):
    assert_same_rows(
        *(training.load_shape_clusters(spark, medium_dir) for _ in range(2))
    )


def test_cluster_count_is_limited_by_distinct_shapes(spark, tables):
    ramp = np.arange(1, 25)
    curves = [ramp, [0.1] * 24, ramp * 0.3, [7] * 24, -ramp, ramp[:23], [0] * 24]
    feed = [
        row
        for meter_id, curve in enumerate(curves)
        for row in hourly(curve, meter_id=meter_id)
    ]
    clusters_df = training.load_shape_clusters(spark, tables(meter_feed=feed))
    assert values(clusters_df, "meter_id", "cluster") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]
