"""Training, champion/challenger evaluation, scoring and the dashboard use the same active model."""

from datetime import timedelta
from math import nan

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from loadlens.columns import FEATURES, POWER
from loadlens.errors import InputError
from loadlens.models import descent, shapes, spark_ml
from loadlens.models.feature_sets import FEATURE_SETS, SEASON_FLAGS
from loadlens.models.linear import LinearModel, Term
from loadlens.models.store import ModelStore
from loadlens.plans import deployment, scoring, training
from loadlens.plans.dashboard import dashboard_refresh
from loadlens.plans.inputs import load_readings_with_duplicates
from loadlens.sources.outputs import OutputPaths
from loadlens.sources.tables import read_table
from tests.brute_force import ElasticNetProblem, metrics, query_shared_input
from tests.files import read_csv_rows, list_data_files, read_json_rows
from tests.rows import add_file, at, line, reading, saved_model, values

pytestmark = pytest.mark.usefixtures("no_success_markers")

TIMESTAMPS = [at("2021-01-01") + timedelta(hours=83 * n) for n in range(300)]
FEED = [reading(n, ts, ts.hour / 4 + ts.year % 10) for n, ts in enumerate(TIMESTAMPS)]
RAW_READINGS = [
    line(1, "1/1/2021", "08:00:00", "1"),
    line(2, "5/6/2022", "23:00:00", "2"),
]


def get_dashboard_models_and_metrics(
    spark, data_dir: str, out_dir: str
) -> tuple[set, list]:
    """Refresh the dashboard and return its prediction model IDs and (model_id, rmse) metric rows."""
    dashboard_refresh(spark, data_dir, out_dir)
    model_ids = {
        point["model_id"]
        for point in read_json_rows(out_dir, "dashboard", "predictions")
    }
    return model_ids, [
        (row["model_id"], row["rmse"])
        for row in read_json_rows(out_dir, "dashboard", "metrics")
    ]


def test_worse_challenger_does_not_replace_active_model(spark, tables, out_dir):
    data_dir = tables(
        meter_feed=FEED, saved_models=[saved_model(7, "2999-01-01", 50.0)]
    )
    assert values(
        training.challenge_saved_model(spark, data_dir, out_dir).where("is_chosen"),
        "role",
    ) == ["challenger"]
    active_model_files = list_data_files(OutputPaths(out_dir).model)

    # Inflate the training labels so that the second challenger performs worse.
    test_ids = values(
        spark.read.parquet(f"{out_dir}/model_frame").where("is_test"), "reading_id"
    )
    bad_dir = tables(
        meter_feed=[
            row if row["reading_id"] in test_ids else row | {POWER: 20.0}
            for row in FEED
        ]
    )
    assert values(
        training.challenge_saved_model(spark, bad_dir, out_dir).where("is_chosen"),
        "role",
    ) == ["incumbent"]
    assert list_data_files(OutputPaths(out_dir).model) == active_model_files
    assert set(
        values(scoring.score_with_saved_model(spark, data_dir, out_dir), "model_id")
    ) == {8}
    assert set(values(scoring.score_with_saved_model(spark, data_dir), "model_id")) == {
        7
    }
    assert values(
        scoring.evaluate_saved_models(spark, data_dir, out_dir), "model_id"
    ) == [7, 8]


def test_dashboard_shows_metrics_only_for_plotted_model(spark, tables, out_dir):
    models = [saved_model(9, "2020-01-01", 1.0), saved_model(4, "2020-06-01", 2.0)]
    data_dir = tables(meter_feed=FEED, raw_readings=RAW_READINGS, saved_models=models)
    rmse_by_model = dict(
        values(
            scoring.evaluate_saved_models(spark, data_dir, out_dir), "model_id", "rmse"
        )
    )
    assert get_dashboard_models_and_metrics(spark, data_dir, out_dir) == (
        {4},
        [(4, rmse_by_model[4])],
    )

    training.train_and_score_holdout(spark, data_dir, out_dir)
    (holdout_metrics,) = read_json_rows(out_dir, "metrics")
    assert get_dashboard_models_and_metrics(spark, data_dir, out_dir) == (
        {10},
        [(10, holdout_metrics["rmse"])],
    )

    assert training.elastic_net_fit(spark, data_dir, out_dir).count() == 6
    assert get_dashboard_models_and_metrics(spark, data_dir, out_dir) == ({11}, [])


def test_missing_feature_error_names_model_and_column(spark, tables, out_dir):
    ModelStore(spark, OutputPaths(out_dir)).add(
        LinearModel(1.0, (Term("voltage", 230.0, 2.0, 1.0),), 10)
    )
    with pytest.raises(InputError, match="Model 1 needs voltage"):
        scoring.week_ahead_forecast(spark, tables(meter_feed=FEED[:1]), out_dir)


def test_retraining_resumes_without_rewriting_earlier_batches(spark, tables, out_dir):
    late_row = reading(900, "2021-02-03 04:00", 9.0, received_at=at("2023-05-01"))
    initial_rows = [row for row in FEED if row["received_at"].year < 2023]
    dirty_rows = [
        initial_rows[0],
        reading(901, None, 1.0),
        reading(902, "2021-01-01", nan),
    ]
    data_dir = tables(
        meter_feed=initial_rows + dirty_rows,
        saved_models=[saved_model(7, "2999-01-01", 0.0)],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ModelStore, "record_metrics", lambda *_: 1 / 0)
        deployment.retrain_and_deploy(spark, data_dir, out_dir)
    deployment.retrain_and_deploy(spark, data_dir, out_dir)
    files_before = list_data_files(out_dir, "deployed_predictions") | list_data_files(
        out_dir, "model_history"
    )
    add_file(data_dir, "meter_feed", [*FEED[100:], late_row])
    actual = (
        deployment.retrain_and_deploy(spark, data_dir, out_dir)
        .toPandas()
        .set_index("reading_id")
    )
    assert files_before < list_data_files(
        out_dir, "deployed_predictions"
    ) | list_data_files(out_dir, "model_history")

    rows = query_shared_input(data_dir, "by_id")
    assert sorted(actual.index) == sorted(rows.reading_id)
    for model_id, year in enumerate((2021, 2022, 2023), start=8):
        batch = rows[rows.received_at.dt.year == year]
        expected = ElasticNetProblem(rows[rows.received_at.dt.year <= year]).predict(
            batch
        )
        actual_batch = actual.loc[batch.reading_id]
        assert set(
            zip(actual_batch.model_id, actual_batch.batch_year, strict=True)
        ) == {(model_id, year)}
        np.testing.assert_allclose(actual_batch.prediction, expected, atol=1e-6)
        expected_metrics = metrics(batch.power, expected) | {"model_id": model_id}
        assert read_json_rows(out_dir, "model_metrics", str(model_id)) == [
            pytest.approx(expected_metrics, abs=1e-6)
        ]
    for view in ("metrics", "predictions"):
        assert {
            row["model_id"] for row in read_json_rows(out_dir, "dashboard", view)
        } == {10}


def test_retraining_without_readings_or_models(spark, tables, empty_dir):
    assert deployment.retrain_and_deploy(spark, empty_dir).isEmpty()
    result_df = deployment.retrain_and_deploy(
        spark, tables(meter_feed=[reading(5, "2021-01-01", 2.0)])
    )
    assert values(result_df, *result_df.columns) == [(5, 2021, 1, 2.0, 2.0)]


def test_scores_external_model_with_different_feature_names(
    spark, tables, out_dir, tmp_path
):
    data_dir = tables(meter_feed=FEED, raw_readings=RAW_READINGS)
    model_dir = str(tmp_path / "foreign")
    store = ModelStore(spark, OutputPaths(out_dir))
    raw_df = read_table(spark, data_dir, "raw_readings")
    with pytest.raises(InputError, match="no model folder at .*foreign"):
        deployment.score_with_model_folder(raw_df, model_dir, store)

    feature_names = ["Hour", "DayOfWeek", "Month", "Year", "IsPeakHour"]
    train_df = (
        load_readings_with_duplicates(spark, data_dir)
        .select(*FEATURES, POWER)
        .toDF(*feature_names, "Load")
    )
    model = spark_ml.fit(train_df, feature_names[::-1], "Load")
    spark_ml.save(model, model_dir)
    model_files = list_data_files(model_dir)
    actual = values(
        deployment.score_with_model_folder(raw_df, model_dir, store), "prediction"
    )
    processed_df = (
        spark.read.parquet(store.outputs.processed)
        .select(*FEATURES)
        .toDF(*feature_names)
    )
    assert actual == pytest.approx(values(model.transform(processed_df), "prediction"))
    assert sorted(read_csv_rows(out_dir, "predictions").prediction) == pytest.approx(
        actual
    )
    assert (
        sorted(
            row["predicted"]
            for row in read_json_rows(out_dir, "dashboard", "predictions")
        )
        == actual
    )
    assert list_data_files(model_dir) == model_files

    model.stages[0].setInputCols(["Hour", "Rain", "Month", "Year", "Wind"])
    spark_ml.save(model, model_dir)
    with pytest.raises(InputError, match="Rain, Wind"):
        deployment.score_with_model_folder(raw_df, model_dir, store)


def test_feature_set_metrics_match_proximal_gradient_descent(spark, small_dir):
    rows = query_shared_input(small_dir, "usable")
    rows = rows[
        np.isfinite(rows[["global_reactive_power", "voltage", "global_intensity"]]).all(
            axis=1
        )
    ]
    rows = rows.assign(
        **{flag: rows.season == season for flag, season in SEASON_FLAGS.items()}
    )
    is_test = (rows.read_at.dt.dayofyear % 5 == 0).to_numpy()
    actual = {
        row.feature_set: row.asDict()
        for row in training.compare_feature_sets(spark, small_dir).collect()
    }
    assert len(actual) == 9
    for name, features in FEATURE_SETS.items():
        x = rows[list(features)].to_numpy(float)
        power = rows.power.to_numpy()[~is_test]
        z = (x - x[~is_test].mean(axis=0)) / x[~is_test].std(axis=0, ddof=1)
        gram = z[~is_test].T @ z[~is_test] / len(power)
        cross_cov = z[~is_test].T @ power / len(power)
        weights = np.zeros(len(features))
        for _ in range(3000):
            updated_weights = weights - 0.2 * (
                gram @ weights - cross_cov + 0.05 * weights / power.std()
            )
            weights = np.sign(updated_weights) * np.maximum(
                np.abs(updated_weights) - 0.2 * 0.05, 0
            )
        expected = metrics(rows.power[is_test], power.mean() + z[is_test] @ weights)
        counts = {
            "feature_set": name,
            "train_rows": len(power),
            "test_rows": is_test.sum(),
        }
        assert actual[name] == pytest.approx(counts | expected, abs=1e-6)


@pytest.mark.parametrize("day", ["2021-01-04", "2021-01-05"])
def test_feature_set_comparison_requires_train_and_test_rows(spark, tables, day):
    row = reading(
        1, day, 1.0, global_reactive_power=0.0, voltage=230.0, global_intensity=4.0
    )
    assert training.compare_feature_sets(spark, tables(meter_feed=[row])).isEmpty()


def test_solvers_raise_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(descent, "MAX_SWEEPS", 3)
    nearly_collinear = np.array([[[1, 0.99, 0.5], [0.99, 1, 0.6], [0.5, 0.6, 1]]])
    with pytest.raises(RuntimeError, match="did not settle"):
        descent.solve_elastic_net(nearly_collinear, np.zeros(1), np.zeros(1))

    monkeypatch.setattr(shapes, "_MAX_ITERATIONS", 1)
    curves = [
        (n, 1.0, shape)
        for n, shape in enumerate(np.random.default_rng(0).random((40, 24)).tolist())
    ]
    with pytest.raises(RuntimeError, match="did not settle"):
        shapes.cluster_shapes(
            spark.createDataFrame(curves, ["meter_id", "level_kw", "shape"]), starts=1
        )
