"""Tests for scoring without a saved model, multi-pass scoring, and replacing the latest model."""

from datetime import timedelta
from math import nan

import pytest

from loadlens.columns import POWER
from loadlens.models.linear import MODELS_PER_PASS, load_model
from loadlens.plans import scoring, training
from loadlens.sources.outputs import OutputPaths
from loadlens.streaming.prediction import stream_score_readings
from tests import awkward
from tests.brute_force import ElasticNetProblem, metrics, query_shared_input
from tests.compare import assert_same_rows, run_query, get_reference_sql
from tests.files import read_csv_rows
from tests.rows import at, reading, saved_model, values


@pytest.mark.parametrize(
    "job", [scoring.evaluate_saved_models, scoring.model_drift_by_month]
)
@pytest.mark.parametrize("count", [MODELS_PER_PASS, 2 * MODELS_PER_PASS + 1])
def test_scoring_handles_tied_model_timestamps_across_passes(spark, tables, job, count):
    timestamps = (
        at("2021-03-15") + model_id // 3 * timedelta(days=50)
        for model_id in range(count)
    )
    models = [
        saved_model(
            model_id, ts.isoformat(), model_id / 7, ("hour", 11.5, 6.9, model_id / 50)
        )
        for model_id, ts in enumerate(timestamps)
    ]
    data_dir = tables(meter_feed=awkward.tables()["meter_feed"], saved_models=models)
    assert_same_rows(job(spark, data_dir), run_query(data_dir, get_reference_sql(job)))


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_with_saved_model,
        scoring.evaluate_saved_models,
        scoring.prediction_sample,
        scoring.prediction_density,
        scoring.residual_profile,
        scoring.model_drift_by_month,
        scoring.week_ahead_forecast,
        stream_score_readings,
    ],
)
def test_scoring_without_saved_model_matches_reference_sql(spark, tables, job):
    data_dir = tables(meter_feed=awkward.tables()["meter_feed"])
    assert_same_rows(job(spark, data_dir), run_query(data_dir, get_reference_sql(job)))


def test_exports_scores_as_csv_with_header(spark, awkward_dir, out_dir):
    scored_pdf = scoring.score_with_saved_model(spark, awkward_dir, out_dir).toPandas()
    exported_pdf = read_csv_rows(out_dir, "scored_readings")
    assert list(exported_pdf.columns) == [POWER, "prediction"]
    assert sorted(exported_pdf.prediction) == pytest.approx(
        sorted(scored_pdf.prediction)
    )


@pytest.mark.parametrize(
    ("intercept", "winner"),
    [
        (0.0, "incumbent"),
        (5.0, "challenger"),
        (nan, "challenger"),
        (None, "challenger"),
    ],
    ids=["exact", "too high", "broken", "none saved"],
)
def test_retraining_keeps_the_better_model(spark, tables, out_dir, intercept, winner):
    timestamps = [at("2023-01-01") + timedelta(hours=n) for n in range(300)]
    feed = [reading(n, ts, float(ts.hour)) for n, ts in enumerate(timestamps)]
    feed += [feed[0], reading(-1, None, 1.0), reading(-2, timestamps[1], nan)]
    incumbent = saved_model(7, "2022-01-01", intercept, ("hour", 0.0, 1.0, 1.0))
    data_dir = tables(
        meter_feed=feed, saved_models=[] if intercept is None else [incumbent]
    )
    comparison_df = training.challenge_saved_model(spark, data_dir, out_dir)
    assert values(comparison_df.where("is_chosen"), "role") == [winner]
    assert (load_model(spark, OutputPaths(out_dir).model).model_id == 7) == (
        winner == "incumbent"
    )

    test_ids = values(
        spark.read.parquet(f"{out_dir}/model_frame").where("is_test"), "reading_id"
    )
    readings_pdf = query_shared_input(data_dir, "by_time")
    test_pdf = readings_pdf[readings_pdf.reading_id.isin(test_ids)]
    expected = metrics(
        test_pdf.power,
        ElasticNetProblem(readings_pdf.drop(test_pdf.index)).predict(test_pdf),
    )
    actual = comparison_df.where("role = 'challenger'").select(*expected).first()
    assert actual.asDict() == pytest.approx(expected, abs=1e-5)
