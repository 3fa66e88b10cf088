"""Streaming jobs that score readings, evaluate forecasts and refit the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from loadlens.columns import FEATURES, POWER
from loadlens.concurrency import run_concurrently
from loadlens.models import elastic_net
from loadlens.models.linear import load_model, build_term_table
from loadlens.models.scoring import scored
from loadlens.models.store import ModelStore
from loadlens.operators.features import with_calendar
from loadlens.operators.forecasts import (
    select_actuals,
    compute_forecast_errors,
    filter_valid_forecasts,
)
from loadlens.operators.moments import compute_cell_moments
from loadlens.operators.readings import READING_KEY
from loadlens.sources.appended import AppendedTable
from loadlens.sources.sinks import write_parquet
from loadlens.streaming.arrivals import (
    DeduplicationLog,
    ingest_new_readings,
    read_meter_stream,
)
from loadlens.streaming.runner import StreamJob, StreamOptions


def stream_score_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Score incoming readings with the latest saved model and log predictions and residuals.

    ``live_predictions`` has one row per reading ID, so deviations from a household's usual pattern
    are visible immediately. The model is loaded once, at job startup. If no model exists, the feed
    is not consumed, and the first run that finds a model scores the entire backlog.
    """
    job = StreamJob(spark, "stream_score_readings", out_dir, options)
    model = ModelStore(spark, job.outputs, data_dir).newest()
    residual = (col(POWER) - col("prediction")).alias("residual")
    predictions_df = scored(
        with_calendar(read_meter_stream(job, data_dir)), model
    ).select("reading_id", *READING_KEY, "prediction", residual, "received_at")
    table = DeduplicationLog.at(
        spark, job.outputs.path("live_predictions"), predictions_df.schema
    )
    if model is not None:
        job.for_each_batch(predictions_df, table.take_in)
    return table.read().drop("received_at")


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join forecasts to actual readings and log the errors, regardless of arrival order.

    ``forecast_errors`` gives forecasters feedback: one row per valid forecast and matching reading,
    joined on meter and time, with error as actual minus forecast power. Either side can arrive
    arbitrarily late, so both are stored partitioned by target month, and each batch is joined only
    to rows for its own target days. A match is logged by the batch in which its second side arrives.
    """
    job = StreamJob(spark, "stream_forecast_errors", out_dir, options)
    forecasts_df = filter_valid_forecasts(job.read(data_dir, "issued_forecasts")).drop(
        "issued_at"
    )
    actuals_df = select_actuals(read_meter_stream(job, data_dir))

    def open_table(path: str, df: DataFrame) -> AppendedTable:
        return AppendedTable.by_month(spark, path, df.schema, "target_at")

    forecasts_table = open_table(job.own_path("forecasts"), forecasts_df)
    actuals_table = open_table(job.own_path("readings"), actuals_df)
    errors_table = open_table(
        job.outputs.path("forecast_errors"),
        compute_forecast_errors(forecasts_df, actuals_df),
    )

    def append_forecast_errors(batch_df: DataFrame, batch_id: int) -> None:
        new_actuals_df, _ = run_concurrently(
            spark,
            lambda: ingest_new_readings(
                actuals_table, batch_id, batch_df.filter(isnotnull("reading_id"))
            ),
            lambda: forecasts_table.append(
                batch_id, batch_df.filter(isnotnull("forecast_id"))
            ),
        )
        new_forecasts_df = forecasts_table.read_batch(batch_id)
        known_actuals_df = actuals_table.earlier_on_days_of(
            batch_id, new_forecasts_df
        ).unionByName(new_actuals_df)
        prior_forecasts_df = forecasts_table.earlier_on_days_of(
            batch_id, new_actuals_df
        )
        errors_df = compute_forecast_errors(
            new_forecasts_df, known_actuals_df
        ).unionByName(compute_forecast_errors(prior_forecasts_df, new_actuals_df))
        errors_table.append(batch_id, errors_df)

    job.for_each_batch(
        forecasts_df.unionByName(actuals_df, allowMissingColumns=True),
        append_forecast_errors,
    )
    return errors_table.read()


def stream_model_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Refit and save the calendar model after each batch, equivalent to a full fit on all rows so far.

    This keeps ``model`` up to date without rescanning readings: the state holds the moments of each
    training cell and is bounded by the calendar features. Returns the latest model's weight per term.
    """
    job = StreamJob(spark, "stream_model_refit", out_dir, options, small_state=True)
    model_store = ModelStore(spark, job.outputs, data_dir)
    cells_df = compute_cell_moments(
        with_calendar(read_meter_stream(job, data_dir)), FEATURES
    )

    def refit_model(snapshot_df: DataFrame, batch_id: int) -> None:
        train_df = write_parquet(snapshot_df, job.own_path("training_cells"))
        if not train_df.isEmpty():
            model_store.add(
                elastic_net.fit(train_df), origin=f"stream_model_refit-{batch_id}"
            )

    job.for_each_total(cells_df, refit_model)
    return build_term_table(spark, load_model(spark, job.outputs.model)).drop(
        "mean", "std"
    )
