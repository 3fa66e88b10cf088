"""Batch pipeline: process logger text into stored readings, a model, metrics and chart data.

The first scan of the text only counts lines per meter and day. Cleaning audit counts are collected
during the write pass, and no later stage rereads the text.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from loadlens.columns import FEATURES, SUPPORTED_FEATURES, POWER
from loadlens.concurrency import run_concurrently
from loadlens.errors import InputError
from loadlens.models import elastic_net, scoring, spark_ml
from loadlens.models.elastic_net import ElasticNet
from loadlens.models.linear import LinearModel
from loadlens.models.store import ModelStore
from loadlens.operators import cleaning, profiles
from loadlens.operators.line_days import LineDayPartitioning
from loadlens.operators.readings import complete
from loadlens.operators.sampling import Holdout
from loadlens.operators.validation import log_preview, validate_raw
from loadlens.sources.outputs import OutputPaths
from loadlens.sources.sinks import read_csv, write_csv, write_json, write_reports
from loadlens.sources.tables import create_local_dataframe
from loadlens.sources.text import TextFormat, read_logger_text

log = logging.getLogger(__name__)

_AUDIT_SCHEMA = ", ".join(f"{name} bigint" for name in cleaning.AUDIT_COUNTS)
_LINE_SCHEMA = "axis_min double, axis_max double"
_SUMMARY_SCHEMA = f"""
    raw_rows bigint, clean_rows bigint, train_rows bigint, test_rows bigint,
    {scoring.METRICS_SCHEMA}"""


@dataclass(frozen=True)
class BatchConfig:
    """Configuration for a batch run.

    Attributes:
        input_path: File or directory of logger text.
        out_dir: Output directory.
        features: Feature columns used to predict power. Readings with a missing feature are
            excluded from the model.
        spark_ml_folder: Whether to fit on individual rows with Spark ML and also save the
            ``PipelineModel`` to ``spark_ml/model`` for other applications.
    """

    input_path: str
    out_dir: str
    text_format: TextFormat = TextFormat()
    holdout: Holdout = Holdout()
    model: ElasticNet = ElasticNet()
    features: tuple[str, ...] = FEATURES
    spark_ml_folder: bool = False

    def __post_init__(self) -> None:
        if not self.features or not set(self.features) <= set(SUPPORTED_FEATURES):
            raise InputError(
                f"Choose the features from {', '.join(SUPPORTED_FEATURES)}"
            )


def store_processed(
    raw_df: DataFrame, outputs: OutputPaths
) -> tuple[DataFrame, dict[str, int]]:
    """Overwrite the processed table with cleaned readings; return the stored rows and audit counts."""
    observation = Observation()
    processed_df = cleaning.processed(
        raw_df, observation, LineDayPartitioning.counted(raw_df)
    )
    table = outputs.processed_table(raw_df.sparkSession, processed_df.schema)
    table.replace_all(processed_df)
    observed_counts = observation.get
    audit = {name: observed_counts.get(name) or 0 for name in cleaning.AUDIT_COUNTS}
    log.info("Cleaning: %s", audit)
    return table.read(), audit


def build_processed(
    spark: SparkSession, config: BatchConfig
) -> tuple[DataFrame, dict[str, int]]:
    """Read and validate the logger text, then clean and store it with `store_processed`."""
    raw_df = validate_raw(
        read_logger_text(spark, config.input_path, config.text_format)
    )
    log_preview("Raw readings", raw_df.drop("line_id"), 5)
    return store_processed(raw_df, OutputPaths(config.out_dir))


def export_evaluation(
    predictions_df: DataFrame, outputs: OutputPaths
) -> dict[str, float | None]:
    """Write test predictions as CSV, and the metrics observed during that write as JSON.

    Returns the metrics, the ``test_rows`` count and the `scoring.axis_bounds`.
    """
    observation = Observation()
    observed_df = predictions_df.select(POWER, "prediction").observe(
        observation,
        count("*").alias("test_rows"),
        *scoring.metrics(),
        *scoring.axis_bounds(),
    )
    write_csv(observed_df, outputs.predictions)
    metrics = observation.get
    write_json(
        create_local_dataframe(
            predictions_df.sparkSession, [metrics], scoring.METRICS_SCHEMA
        ),
        outputs.metrics,
    )
    log.info("Held out: %s", metrics)
    return metrics


def run_batch(spark: SparkSession, config: BatchConfig) -> DataFrame:
    """Run the full pipeline, overwriting all previous outputs, and return a single-row summary.

    The summary contains the raw, clean, training and test row counts, and the test RMSE, R-squared
    and MAE.

    Raises:
        InputError: The input is empty, is missing required columns or yields no training rows.
    """
    outputs = OutputPaths(config.out_dir)
    readings, audit = build_processed(spark, config)
    is_test = config.holdout.is_test(("meter_id", "date_time"))
    features_df = readings.select(
        POWER, *dict.fromkeys((*FEATURES, *config.features)), is_test.alias("is_test")
    )
    cells = elastic_net.training_cells(features_df, "is_test")
    reports = {
        f"charts/{name}": chart_df
        for name, chart_df in profiles.build_charts_from_cells(cells).items()
    }
    reports["audit"] = create_local_dataframe(spark, [audit], _AUDIT_SCHEMA)
    evaluation, _ = run_concurrently(
        spark,
        lambda: _train_and_test(complete(features_df, config.features), cells, config),
        lambda: write_reports(spark, reports, outputs.root),
    )
    summary_df = create_local_dataframe(spark, [audit | evaluation], _SUMMARY_SCHEMA)
    return write_json(summary_df, outputs.path("summary"))


def _train_and_test(
    features_df: DataFrame, cells: DataFrame, config: BatchConfig
) -> dict[str, float | None]:
    spark = features_df.sparkSession
    outputs = OutputPaths(config.out_dir)
    store = ModelStore(spark, outputs)
    model = store.add(
        _fit(features_df.filter("NOT is_test"), cells.filter("NOT is_test"), config)
    )

    predictions_df = scoring.scored(features_df.filter("is_test"), model).select(
        POWER, "prediction"
    )
    evaluation, _ = run_concurrently(
        spark,
        lambda: export_evaluation(predictions_df, outputs),
        lambda: log_preview("Predictions", predictions_df, 10),
    )
    exported_df = read_csv(spark, outputs.predictions, predictions_df.schema)
    identity_line_df = create_local_dataframe(spark, [evaluation], _LINE_SCHEMA)
    run_concurrently(
        spark,
        lambda: write_json(
            scoring.compute_density_grid(exported_df),
            outputs.path("charts", "actual_vs_predicted"),
        ),
        lambda: write_json(identity_line_df, outputs.path("charts", "identity_line")),
        lambda: store.record_metrics(model.model_id, evaluation),
    )
    return evaluation | {"train_rows": model.readings}


def _fit(train_df: DataFrame, cells: DataFrame, config: BatchConfig) -> LinearModel:
    """Fit on pre-aggregated cells, or on rows with Spark ML for custom features or pipeline export."""
    if config.features == FEATURES and not config.spark_ml_folder:
        return elastic_net.fit(cells, config.model)
    pipeline_model = spark_ml.fit(train_df, config.features, POWER, config.model)
    if config.spark_ml_folder:
        spark_ml.save(
            pipeline_model, OutputPaths(config.out_dir).within("spark_ml").model
        )
    return replace(spark_ml.to_linear_model(pipeline_model), readings=train_df.count())
