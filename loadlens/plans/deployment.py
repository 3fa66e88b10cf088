"""Model deployment jobs: retrain as readings arrive, or import an externally trained model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from loadlens.columns import FEATURES, POWER
from loadlens.concurrency import run_concurrently
from loadlens.models import grouped, scoring, spark_ml
from loadlens.models.linear import LinearModel
from loadlens.models.store import ModelStore
from loadlens.operators.features import with_calendar
from loadlens.operators.moments import compute_cell_moments
from loadlens.operators.validation import log_preview
from loadlens.plans.batch import store_processed
from loadlens.plans.dashboard import publish_model_views
from loadlens.sources import folders
from loadlens.sources.appended import BATCH_COLUMN
from loadlens.sources.sinks import write_csv, write_parquet
from loadlens.sources.tables import create_local_dataframe
from loadlens.streaming.arrivals import DeduplicationLog, read_meter_stream
from loadlens.streaming.runner import SINGLE_BATCH_OPTIONS, StreamJob

log = logging.getLogger(__name__)

_PREDICTIONS = f"reading_id bigint, batch_year int, model_id bigint, {POWER} double, prediction double"


def retrain_and_deploy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain and deploy a model for each arrival year, then score that year's readings.

    A batch contains the new readings for one arrival year. Its model is fitted on the stored cell
    moments of this and all earlier batches, then registered in the `ModelStore` under the next id
    with its metrics on the batch. The dashboard's scatter plot and metrics use the latest model.

    Returns ``deployed_predictions``, which records the model id and prediction for each reading.
    Later batches never modify existing rows.
    """
    job = StreamJob(spark, "retrain_and_deploy", out_dir, SINGLE_BATCH_OPTIONS)
    store = ModelStore(spark, job.outputs, data_dir)
    readings = read_meter_stream(job, data_dir).drop("meter_id")
    dedup_log = DeduplicationLog.at(
        spark, job.own_path("counted_readings"), readings.schema
    )
    table_path = job.outputs.path("deployed_predictions")

    def process_batch(batch_df: DataFrame, run_id: int) -> None:
        new_df = with_calendar(dedup_log.take_in(batch_df, run_id)).withColumn(
            "batch_year", F.year("received_at")
        )
        models = _fit_models_by_year(job, new_df, run_id)
        for year, model in models.items():
            batch_id = f"{run_id}-{year}"
            if not folders.exists(
                spark, marker_path := job.own_path(f"finished/{batch_id}")
            ):
                store.add(model, origin=f"retrain_and_deploy-{batch_id}")
                score_with_latest_model(
                    store,
                    new_df.filter(col("batch_year") == year),
                    f"{table_path}/{BATCH_COLUMN}={batch_id}",
                )
                folders.touch(spark, marker_path)
        if models:
            publish_model_views(
                new_df.filter(col("batch_year") == max(models)), ["reading_id"], store
            )

    job.for_each_batch(readings, process_batch)
    if not folders.exists(spark, table_path):
        return create_local_dataframe(spark, [], _PREDICTIONS)
    return spark.read.schema(_PREDICTIONS).parquet(table_path).drop(BATCH_COLUMN)


def score_with_latest_model(store: ModelStore, batch_df: DataFrame, path: str) -> None:
    """Score a batch with the latest model, write the predictions and record the model's metrics."""
    model, observation = store.newest(), Observation()
    predictions_df = scoring.scored(batch_df, model).select(
        "reading_id", "batch_year", "model_id", POWER, "prediction"
    )
    write_parquet(predictions_df.observe(observation, *scoring.metrics()), path)
    store.record_metrics(model.model_id, observation.get)


def _fit_models_by_year(
    job: StreamJob, new_df: DataFrame, run_id: int
) -> dict[int, LinearModel]:
    """Fit a model per arrival year in the run, oldest first, on all readings through that batch."""
    run_cells = write_parquet(
        compute_cell_moments(new_df, ["batch_year", *FEATURES]),
        job.own_path(f"cells/run={run_id}"),
    )
    years = sorted(
        year for (year,) in run_cells.select("batch_year").distinct().collect()
    )
    if not years:
        return {}
    all_cells = job.spark.read.schema(run_cells.schema).parquet(job.own_path("cells"))
    cutoff_years = F.filter(
        lit(years), lambda year: (col("run") < run_id) | (col("batch_year") <= year)
    )
    model_rows = grouped.fit_groups(
        all_cells.withColumn("until", explode(cutoff_years)), "until"
    ).collect()
    return {row.until: LinearModel.from_row(row) for row in sorted(model_rows)}


def import_model(store: ModelStore, model_path: str) -> LinearModel:
    """Register a saved Spark ML model, mapping its inputs to this library's feature names.

    Raises:
        InputError: The path is missing, isn't a scaled linear model, or has an unknown input column.
    """
    model = store.add(spark_ml.read_linear_model(store.spark, model_path))
    log.info(
        "Model %d is %s, on %s", model.model_id, model_path, ", ".join(model.features)
    )
    return model


def score_with_model_folder(
    raw_df: DataFrame, model_path: str, store: ModelStore
) -> DataFrame:
    """Clean raw readings and score them with an externally trained Spark ML model.

    Writes actual and predicted power to ``predictions`` as CSV, and a sample to the dashboard's
    scatter plot. The model directory is not modified. Returns each cleaned line's id, timestamp,
    power and prediction.
    """
    model = import_model(store, model_path)
    log_preview("Raw readings", raw_df, 5)
    readings, audit = store_processed(raw_df, store.outputs)
    predictions_df = scoring.scored(readings, model).select(
        "line_id", "date_time", POWER, "prediction"
    )
    run_concurrently(
        store.spark,
        lambda: write_csv(
            predictions_df.select(POWER, "prediction"), store.outputs.predictions
        ),
        lambda: publish_model_views(readings, ["line_id"], store, audit["clean_rows"]),
        lambda: log_preview(
            "Predictions", predictions_df.select(POWER, "prediction"), 10
        ),
    )
    return predictions_df
