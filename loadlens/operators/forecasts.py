"""Evaluation of other teams' forecasts against actual readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct

from loadlens.columns import POWER
from loadlens.functions.numbers import is_finite
from loadlens.functions.statistics import error_metrics

TARGET_KEY = ("meter_id", "target_at")


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts that have a finite value and were issued before their target time."""
    return forecasts.filter(
        is_finite("forecast_kw") & (col("issued_at") < col("target_at"))
    )


def select_actuals(readings: DataFrame) -> DataFrame:
    """Select actual power readings, keyed by `TARGET_KEY` for joining to forecasts."""
    return readings.select(
        "reading_id", "meter_id", col("read_at").alias("target_at"), POWER
    )


def compute_forecast_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute actual minus forecast power for each forecast and matching `select_actuals` row."""
    error_kw = (col(POWER) - col("forecast_kw")).alias("error_kw")
    matched = forecasts.join(actuals, list(TARGET_KEY))
    return matched.select(
        "forecast_id", "reading_id", "forecaster", *TARGET_KEY, error_kw
    )


def compute_accuracy(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each forecaster's error metrics from their latest valid forecast for each reading.

    ``readings`` has one row per meter and timestamp, and reissued forecasts are deduplicated
    first, so the join never fans out.
    """
    latest_forecast = max_by("forecast_kw", struct("issued_at", "forecast_id")).alias(
        "forecast_kw"
    )
    return (
        filter_valid_forecasts(forecasts)
        .groupBy("target_at", "meter_id", "forecaster")
        .agg(latest_forecast)
        .join(select_actuals(readings), list(TARGET_KEY), "left")
        .groupBy("forecaster")
        .agg(
            count("*").alias("forecasts"),
            count(POWER).alias("matched"),
            *error_metrics(POWER, "forecast_kw", "bias", "rmse", "mae", "r2"),
        )
    )
