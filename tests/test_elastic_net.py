"""Compare global, per-meter and validation fits of the calendar model with a brute-force reference."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from loadlens.columns import FEATURES, POWER
from loadlens.errors import EmptyTrainingSetError
from loadlens.models import linear, scoring, spark_ml
from loadlens.models.elastic_net import ElasticNet
from loadlens.models.linear import load_model
from loadlens.plans import training
from loadlens.plans.inputs import load_readings_with_duplicates
from loadlens.sources.outputs import OutputPaths
from loadlens.streaming.prediction import stream_model_refit
from tests.brute_force import ElasticNetProblem, metrics, rmse, query_shared_input
from tests.files import read_csv_rows, read_json_rows
from tests.rows import at, reading


def make_readings_at_interval(interval: timedelta, powers) -> list[dict]:
    return [
        reading(n, at("2023-12-30") + n * interval, power)
        for n, power in enumerate(powers)
    ]


DEGENERATE_FEEDS = {
    "one row": make_readings_at_interval(timedelta(), [2.5]),
    "one moment": make_readings_at_interval(timedelta(), [1.0, 2.0, 6.0]),
    "constant power": make_readings_at_interval(timedelta(hours=7), [0.1] * 30),
    "collinear features": make_readings_at_interval(
        timedelta(days=3, hours=8), [0.5, 4.0]
    )
    * 3,
    "large powers": make_readings_at_interval(
        timedelta(hours=5), [1e4 + 300 * (n % 7) for n in range(40)]
    ),
}


def assert_matches_reference_solution(terms_df, problem: ElasticNetProblem) -> None:
    weights = terms_df.toPandas().set_index("term")
    assert set(weights.readings) == {len(problem.train)}
    assert weights.weight["intercept"] == pytest.approx(problem.intercept, rel=1e-10)
    actual = weights.weight[list(FEATURES)]
    np.testing.assert_allclose(actual, problem.weights, rtol=1e-3, atol=1e-5)


def test_fit_matches_brute_force(spark, awkward_dir):
    rows = query_shared_input(awkward_dir, "usable")
    terms_df = training.elastic_net_fit(spark, awkward_dir)
    assert_matches_reference_solution(terms_df, ElasticNetProblem(rows))
    scaling = terms_df.toPandas().set_index("term")
    np.testing.assert_allclose(
        scaling["mean"][list(FEATURES)], rows[list(FEATURES)].mean(), 1e-12
    )
    np.testing.assert_allclose(
        scaling["std"][list(FEATURES)], rows[list(FEATURES)].std(), 1e-12
    )
    assert scaling.loc["intercept", ["mean", "std"]].isna().all()


@pytest.mark.parametrize("case", DEGENERATE_FEEDS)
def test_fit_on_degenerate_rows(spark, tables, case):
    data_dir = tables(meter_feed=DEGENERATE_FEEDS[case])
    problem = ElasticNetProblem(query_shared_input(data_dir, "usable"))
    assert_matches_reference_solution(
        training.elastic_net_fit(spark, data_dir), problem
    )


def test_streaming_fit_matches_brute_force(spark, awkward_dir, empty_dir):
    problem = ElasticNetProblem(query_shared_input(awkward_dir, "usable"))
    assert_matches_reference_solution(stream_model_refit(spark, awkward_dir), problem)
    assert stream_model_refit(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        training.elastic_net_fit,
        training.train_and_score_holdout,
        training.spark_ml_holdout,
        training.nonlinear_power_model,
    ],
)
def test_empty_training_set_error_lists_required_columns(spark, tables, job):
    data_dir = tables(
        meter_feed=[reading(1, None, 1.0), reading(2, "2023-01-01", float("nan"))]
    )
    with pytest.raises(
        EmptyTrainingSetError, match="is_peak_hour, global_active_power"
    ):
        job(spark, data_dir)


@pytest.mark.parametrize(
    ("job", "folder"),
    [(training.train_and_score_holdout, ""), (training.spark_ml_holdout, "spark_ml")],
)
def test_holdout_is_scored_by_model_fit_on_training_split(
    spark, awkward_dir, out_dir, job, folder
):
    readings = query_shared_input(awkward_dir, "by_time")
    scored = job(spark, awkward_dir, out_dir).toPandas()
    rows = readings.merge(scored, on=["reading_id", POWER], validate="1:1")
    assert len(rows) == len(readings) == len(scored)
    test = rows[rows.is_test]
    assert abs(len(test) - len(rows) / 5) <= 2 * len(rows) ** 0.5
    expected = ElasticNetProblem(rows[~rows.is_test]).predict(rows)
    np.testing.assert_allclose(rows.prediction, expected, atol=1e-3)

    assert read_json_rows(out_dir, folder, "metrics") == [
        pytest.approx(metrics(test.power, test.prediction))
    ]
    exported = read_csv_rows(out_dir, folder, "predictions")
    assert list(exported.columns) == [POWER, "prediction"]
    np.testing.assert_allclose(
        np.sort(exported, axis=0), np.sort(test[exported.columns], axis=0)
    )


def test_cross_validation_matches_brute_force(spark, awkward_dir, out_dir):
    rows = query_shared_input(awkward_dir, "usable")
    scores = training.tune_elastic_net(spark, awkward_dir, out_dir).collect()
    assert len({(score.penalty, score.l1_share) for score in scores}) == 9
    for score in scores:
        errors = np.concatenate(
            [
                fold.power
                - ElasticNetProblem(rows.drop(fold.index), *score[:2]).predict(fold)
                for _, fold in rows.groupby(rows.day_of_month % 5)
            ]
        )
        assert (score.cv_rmse, score.cv_mae) == pytest.approx(
            (rmse(errors), np.abs(errors).mean())
        )
    (best,) = [score for score in scores if score.is_best]
    assert best.cv_rmse == min(score.cv_rmse for score in scores)
    saved_terms_df = linear.build_term_table(
        spark, load_model(spark, OutputPaths(out_dir).model)
    )
    assert_matches_reference_solution(
        saved_terms_df, ElasticNetProblem(rows, best.penalty, best.l1_share)
    )


def test_validation_requires_two_folds_or_two_years(spark, tables, empty_dir):
    single_fold_dir = tables(
        meter_feed=[reading(1, "2023-01-01", 1.0), reading(2, "2023-02-06", 2.0)]
    )
    for data_dir in (single_fold_dir, empty_dir):
        assert training.tune_elastic_net(spark, data_dir).isEmpty()
        assert training.yearly_backtest(spark, data_dir).isEmpty()


def test_backtest_matches_brute_force(spark, awkward_dir):
    rows = query_shared_input(awkward_dir, "usable")
    report = {
        row.test_year: row
        for row in training.yearly_backtest(spark, awkward_dir).collect()
    }
    assert sorted(report) == sorted(set(rows.year))[1:]
    for year, actual in report.items():
        train = rows[rows.year < year]
        test = rows[rows.year == year]
        errors = test.power - ElasticNetProblem(train).predict(test)
        baseline_rmse = rmse(test.power - train.power.mean())
        expected = (
            year,
            len(train),
            len(test),
            rmse(errors),
            errors.abs().mean(),
            baseline_rmse,
        )
        assert tuple(actual) == pytest.approx(expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_per_meter_models_match_brute_force(spark, request, out_dir, folder):
    data_dir = request.getfixturevalue(folder)
    readings_by_meter = {
        meter_id: rows
        for meter_id, rows in query_shared_input(data_dir, "by_time").groupby(
            "meter_id"
        )
        if len(rows) >= 50
    }
    models = training.meter_models(spark, data_dir, out_dir).collect()
    assert sorted(model.meter_id for model in models) == sorted(readings_by_meter)
    for model in models:
        problem = ElasticNetProblem(readings_by_meter[model.meter_id])
        train_rmse = rmse(problem.train.power - problem.predict(problem.train))
        expected = (len(problem.train), problem.intercept, *problem.weights, train_rmse)
        assert model[1:] == pytest.approx(expected, abs=1e-7)

    saved_model = spark.read.parquet(OutputPaths(out_dir).path("meter_models")).first()
    features = readings_by_meter[saved_model.meter_id][list(FEATURES)]
    assert [term.mean for term in saved_model.terms] == pytest.approx(
        list(features.mean())
    )
    assert [term.std for term in saved_model.terms] == pytest.approx(
        list(features.std())
    )


def test_spark_ml_model_round_trip_and_linear_conversion(spark, small_dir, out_dir):
    readings_df = load_readings_with_duplicates(spark, small_dir)
    features = ("hour", "voltage", "global_intensity")
    assert spark_ml.load(spark, out_dir) is None
    spark_ml.save(spark_ml.fit(readings_df, features), out_dir)
    model = spark_ml.load(spark, out_dir)

    valid_df = readings_df.dropna(subset=list(features))
    evaluator = RegressionEvaluator(labelCol=POWER)
    expected = {
        name: evaluator.evaluate(
            model.transform(valid_df), {evaluator.metricName: name}
        )
        for name in scoring.METRICS
    }
    actual = (
        scoring.scored(valid_df, spark_ml.to_linear_model(model))
        .agg(*scoring.metrics())
        .first()
    )
    assert actual.asDict() == pytest.approx(expected)
    assert actual.r2 > 0.9


@pytest.mark.parametrize(
    "settings", [{"penalty": -1}, {"l1_share": 1.5}, {"max_iterations": 0}]
)
def test_rejects_out_of_range_hyperparameters(settings):
    with pytest.raises(ValueError):
        ElasticNet(**settings)
