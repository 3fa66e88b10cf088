"""Publish dashboard data as JSON for any web page or charting tool."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, struct

from loadlens.columns import POWER
from loadlens.concurrency import run_concurrently
from loadlens.models import scoring
from loadlens.models.store import ModelStore
from loadlens.operators import profiles
from loadlens.operators.cleaning import LINE_KEY
from loadlens.operators.distribution import compute_histogram
from loadlens.operators.sampling import SCATTER_POINTS, sample_uniformly
from loadlens.plans.batch import store_processed
from loadlens.sources.outputs import OutputPaths
from loadlens.sources.sinks import write_json, write_reports
from loadlens.sources.tables import read_table_with_inferred_schema


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and store the raw readings, rebuild all dashboard data, and return the panels.

    All panels are computed from the same stored table, so they are consistent with each other. The
    result has one row per panel (hour, weekday, month, period, season, total) and label, with the
    count, sum, mean, min, max and standard deviation of power. See `publish` for the outputs.
    """
    outputs = OutputPaths.of(spark, "dashboard_refresh", out_dir)
    readings, _ = store_processed(
        read_table_with_inferred_schema(
            spark, data_dir, "raw_readings", small_tasks=True
        ),
        outputs,
    )
    return publish(readings, outputs)


def publish(readings: DataFrame, outputs: OutputPaths) -> DataFrame:
    """Write all dashboard data from the processed readings, and return the calendar panels.

    Writes ``panels``, ``cards``, ``seasons``, ``distribution`` and the `publish_model_views` outputs
    under ``dashboard``. The other views reuse the total panel's power range and row count, so the
    readings are scanned only three times.
    """
    spark = readings.sparkSession
    panels_df = write_json(
        profiles.panels(profiles.aggregate_panel_cells(readings)),
        outputs.path("dashboard", "panels"),
    )
    total_df = panels_df.filter(col("panel") == "total")
    bounds_df = total_df.select(explode(array("min_power", "max_power")).alias(POWER))
    views = {
        "cards": profiles.cards(panels_df),
        "seasons": profiles.build_season_pie(panels_df),
        "distribution": compute_histogram(readings, extremes=bounds_df),
    }
    count = sum(row.readings for row in total_df.collect())
    run_concurrently(
        spark,
        lambda: write_reports(spark, views, outputs.path("dashboard")),
        lambda: publish_model_views(
            readings, LINE_KEY, ModelStore(spark, outputs), count
        ),
    )
    return panels_df


def publish_model_views(
    readings: DataFrame, key: Sequence[str], store: ModelStore, count: int | None = None
) -> None:
    """Write the dashboard's ``predictions`` and ``metrics`` for the latest model in the store.

    Predictions cover 1,000 readings sampled uniformly by ``key``, and fall back to the actual values
    if there is no model. Metrics are empty unless the latest model has been evaluated.
    """
    model = store.newest()
    input_df = readings.select(
        struct(*key).alias("key"), POWER, *(model.features if model else ())
    )
    scatter_df = scoring.build_scatter_points(
        sample_uniformly(input_df, "key", SCATTER_POINTS, total=count), model
    )
    model_id = lit(model and model.model_id).cast("bigint").alias("model_id")
    views = {
        "predictions": scatter_df.select(
            "actual", "predicted", "line_min", "line_max", model_id
        ),
        "metrics": store.metrics_of(model).withColumn("r2_percent", 100 * col("r2")),
    }
    write_reports(store.spark, views, store.outputs.path("dashboard"))
