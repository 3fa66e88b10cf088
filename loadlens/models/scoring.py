"""Apply saved models to readings with calendar features and summarise their errors."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    make_dt_interval,
    sequence,
    struct,
    when,
)

from loadlens.columns import POWER
from loadlens.errors import InputError
from loadlens.functions.clock import hour_start, timestamp_ntz_literal
from loadlens.functions.statistics import error_metrics
from loadlens.models.linear import LinearModel
from loadlens.operators.features import with_calendar
from loadlens.operators.filters import filter_without_pushdown

METRICS = ("rmse", "r2", "mae")
METRICS_SCHEMA = ", ".join(f"{name} double" for name in METRICS)

CELLS_PER_KW = 8
WEEK_HOURS = 168

_SCORE_TYPE = "struct<model_id: bigint, prediction: double>"
_CELL_LIMIT = float(2**63)


def _score(model: LinearModel) -> Column:
    return struct(lit(model.model_id), model.prediction()).cast(_SCORE_TYPE)


def scored(readings: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add ``model_id`` and ``prediction`` columns. The result is empty if ``model`` is None."""
    if model is None:
        return scored(readings, LinearModel(0.0, ())).filter(lit(False))
    if missing := set(model.features).difference(readings.columns):
        raise InputError(
            f"Model {model.model_id} needs {', '.join(sorted(missing))}, which these rows lack"
        )
    return readings.withColumns(
        {
            "model_id": lit(model.model_id).cast("bigint"),
            "prediction": model.prediction(),
        }
    )


def metrics() -> list[Column]:
    """Return aggregate expressions that compute `METRICS` over scored readings."""
    return error_metrics(POWER, "prediction", *METRICS)


def axis_bounds() -> list[Column]:
    """Return min and max aggregates over actual and predicted power, for a plot's identity line."""
    return [
        F.min(least(POWER, "prediction")).alias("axis_min"),
        F.max(greatest(POWER, "prediction")).alias("axis_max"),
    ]


def build_scatter_points(sample: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add ``actual``, ``predicted`` and the range of the actual values to a small sample.

    If ``model`` is None, predictions equal the actual values, so all points lie on the identity line.
    """
    global_window = Window.partitionBy()
    return sample.withColumns(
        {
            "actual": col(POWER),
            "predicted": col(POWER) if model is None else model.prediction(),
            "line_min": F.min(POWER).over(global_window),
            "line_max": F.max(POWER).over(global_window),
        }
    )


def compute_density_grid(
    predictions: DataFrame, cells_per_kw: int = CELLS_PER_KW
) -> DataFrame:
    """Compute a 2D histogram of actual versus predicted power, for plotting any number of rows.

    Rows are dropped if a value is not finite or its bin index would overflow a 64-bit integer.
    """
    coordinates = predictions.select(
        (col(POWER) * cells_per_kw).alias("actual_cell"),
        (col("prediction") * cells_per_kw).alias("predicted_cell"),
    )
    range_checks = [
        (col(axis) >= -_CELL_LIMIT) & (col(axis) < _CELL_LIMIT)
        for axis in coordinates.columns
    ]
    return (
        filter_without_pushdown(coordinates, reduce(and_, range_checks))
        .groupBy(*(floor(axis).alias(axis) for axis in coordinates.columns))
        .agg(count("*").alias("readings"))
    )


def summarise_residuals(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count, mean power and error metrics, grouped by ``keys``."""
    return predictions.groupBy(*keys).agg(
        count("*").alias("readings"),
        avg(POWER).alias("avg_power"),
        *error_metrics(POWER, "prediction", "bias", "mae", "rmse"),
    )


def compare_models(
    readings: DataFrame, model_batches: Iterable[Sequence[LinearModel]]
) -> DataFrame:
    """Compute metrics for each model with a finite intercept, using one scan per batch of models."""

    def score_batch(models: Sequence[LinearModel]) -> DataFrame:
        scores = [_score(model) for model in models if math.isfinite(model.intercept)]
        return readings.select(
            POWER, inline(array(*scores).cast(f"array<{_SCORE_TYPE}>"))
        )

    return (
        reduce(DataFrame.unionByName, map(score_batch, model_batches))
        .groupBy("model_id")
        .agg(
            count("*").alias("readings"),
            *error_metrics(POWER, "prediction", "rmse", "mae", "r2"),
            *axis_bounds(),
        )
    )


def score_as_of(
    readings: DataFrame, model_batches: Iterable[Sequence[LinearModel]]
) -> DataFrame:
    """Score each reading with the latest model saved at or before its timestamp.

    Models must be ordered newest first. Readings that predate every model are dropped.
    """
    result = scored(readings, None)
    for models in filter(None, model_batches):
        conditions = [
            col("read_at") >= timestamp_ntz_literal(model.saved_at) for model in models
        ]
        as_of_score = coalesce(*map(when, conditions, map(_score, models)))
        predictions = readings.filter(conditions[-1]).select(
            "*", inline(array(as_of_score))
        )
        result = result.unionByName(predictions)
        readings = readings.filter(~conditions[-1])
    return result


def forecast_ahead(
    readings: DataFrame, model: LinearModel | None, hours: int = WEEK_HOURS
) -> DataFrame:
    """Forecast the ``hours`` after each meter's last reading, with per-meter bias correction."""
    meter_stats = (
        scored(readings, model)
        .groupBy("meter_id")
        .agg(
            F.max("read_at").alias("last_at"),
            *error_metrics(POWER, "prediction", "bias"),
        )
    )
    targets = (
        meter_stats.withColumn("last_hour", hour_start("last_at"))
        .withColumn("horizon", explode(sequence(lit(1), lit(hours))))
        .withColumn("target_at", col("last_hour") + make_dt_interval(hours="horizon"))
    )
    forecast_kw = (col("prediction") + col("bias")).alias("forecast_kw")
    return scored(with_calendar(targets, "target_at"), model).select(
        "meter_id", "horizon", "target_at", forecast_kw
    )
