"""Jobs that score readings with saved models and evaluate models and forecasts against actuals.

Saved models come from the ``saved_models`` table, plus any that training has added in ``out_dir``.
The latest model is the most recently saved, with ties broken by highest id. Unless noted otherwise,
each job uses every usable row of the feed and returns no rows if there is no saved model. Residuals
are actual minus predicted power.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.columns import POWER
from loadlens.models import scoring
from loadlens.models.store import ModelStore
from loadlens.operators import forecasts
from loadlens.operators.features import with_calendar
from loadlens.operators.sampling import get_earliest_readings
from loadlens.plans.inputs import (
    load_unique_readings_by_time,
    load_readings_with_duplicates,
)
from loadlens.sources.sinks import write_csv, write_json, write_parquet
from loadlens.sources.tables import read_table


def _score_readings(store: ModelStore) -> DataFrame:
    return scoring.scored(
        load_readings_with_duplicates(store.spark, store.data_dir), store.newest()
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every reading with the latest model and export actual and predicted power as CSV.

    The model is applied with its training-time scaling; nothing is refitted. ``scored_readings`` is
    intended for tools outside Spark. The returned DataFrame also includes the reading id and the
    model id.
    """
    store = ModelStore.of(spark, "score_with_saved_model", data_dir, out_dir)
    predictions = _score_readings(store)
    write_csv(
        predictions.select(POWER, "prediction"), store.outputs.path("scored_readings")
    )
    return predictions.select("reading_id", "model_id", POWER, "prediction")


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate every saved model on the current readings and write the metrics as JSON.

    Models from different runs are only comparable on the same readings. ``saved_model_metrics``
    contains each model's RMSE, MAE, R² and scatter plot axis range. Models without a finite
    intercept are excluded. A dashboard using the same directory then shows the latest model.
    """
    store = ModelStore.of(spark, "evaluate_saved_models", data_dir, out_dir)
    scores = scoring.compare_models(
        load_readings_with_duplicates(spark, data_dir), store.history()
    )
    metrics = write_json(scores, store.outputs.path("saved_model_metrics"))
    if (latest_model := store.newest()) and (
        metrics_row := metrics.filter(metrics.model_id == latest_model.model_id).first()
    ):
        store.keep(latest_model)
        store.record_metrics(latest_model.model_id, metrics_row.asDict())
    return metrics


def prediction_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the first 1,000 readings with predictions for the actual vs. predicted scatter plot.

    Readings are deduplicated by id and ordered by timestamp, then id. ``line_min`` and ``line_max``
    are the endpoints of the identity line. If there is no saved model, the prediction falls back to
    the actual power.
    """
    sample = with_calendar(
        get_earliest_readings(read_table(spark, data_dir, "meter_feed"))
    )
    points = scoring.build_scatter_points(
        sample, ModelStore.of(spark, "prediction_sample", data_dir, out_dir).newest()
    )
    return points.select(
        "reading_id", "read_at", "actual", "predicted", "line_min", "line_max"
    )


def prediction_density(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a 2D histogram of actual vs. predicted power with 0.125 kW bins.

    Unlike the sampled scatter plot, it covers every reading and renders equally fast at any data
    volume. A bin's index is eight times its lower edge in kW. Empty bins are omitted.
    """
    return scoring.compute_density_grid(
        _score_readings(ModelStore.of(spark, "prediction_density", data_dir, out_dir))
    )


def residual_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise the latest model's residuals by month and hour to show over- and underprediction.

    A pattern in ``bias``, the mean residual, indicates an effect the model has failed to learn. Each
    month of the year and hour of the day also has its reading count, mean power, MAE and RMSE.
    """
    store = ModelStore.of(spark, "residual_profile", data_dir, out_dir)
    return scoring.summarise_residuals(_score_readings(store), "month", "hour")


def model_drift_by_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute monthly errors for the model active at the time, to show when retraining was due.

    Each reading is scored by the latest model as of its timestamp; readings that predate all models
    are excluded. A month in which the model changed has one row per model.
    """
    history = ModelStore.of(spark, "model_drift_by_month", data_dir, out_dir).history()
    predictions = scoring.score_as_of(
        load_readings_with_duplicates(spark, data_dir), history
    )
    group_keys = ("year", "month", "model_id")
    return scoring.summarise_residuals(predictions, *group_keys).select(
        *group_keys, "readings", "bias", "rmse", "mae"
    )


def week_ahead_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a bias-corrected forecast of each meter's next 168 hours.

    The latest model's predictions are offset by the meter's historical mean residual. Each meter's
    forecast in ``week_ahead`` starts at the first clock hour after its last reading.
    """
    store = ModelStore.of(spark, "week_ahead_forecast", data_dir, out_dir)
    readings = load_readings_with_duplicates(spark, data_dir)
    forecast = scoring.forecast_ahead(readings, store.newest())
    return write_parquet(forecast, store.outputs.path("week_ahead"))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each external forecaster with the same metrics as the library's own models.

    Uses each forecaster's latest forecast issued before the target time, joined to the deduplicated
    readings on meter and timestamp. Returns forecast and match counts per forecaster, and the bias,
    RMSE, MAE and R² of the matched forecasts. No saved model is required.
    """
    readings = load_unique_readings_by_time(spark, data_dir)
    issued_forecasts = read_table(readings.sparkSession, data_dir, "issued_forecasts")
    return forecasts.compute_accuracy(issued_forecasts, readings)
