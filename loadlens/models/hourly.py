"""Short-term forecasts based on each household's hourly load history.

The input is the output of `loadlens.operators.readings.compute_hourly_loads`. It has at most one
row per meter and hour, so window partitions by meter are bounded in size.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    hour,
    isnotnull,
    lit,
    median,
    pmod,
    when,
    year,
)

from loadlens.functions.calendar import in_peak
from loadlens.functions.clock import HOURS_PER_DAY, hour_number
from loadlens.operators.moments import (
    compute_cell_moments,
    covariance_of,
    mean_of,
    pool_moments,
)
from loadlens.sources.tables import create_local_dataframe

MIN_HISTORY_HOURS = 48

_PREDICTORS = ("lag_1", "lag_24", "peak")
_VARIABLES = (*_PREDICTORS, "load_kw")
_LAGGED_SCHEMA = """
    train_rows bigint, test_rows bigint, intercept double, w_lag_1 double, w_lag_24 double,
    w_peak double, rmse double, persistence_rmse double"""
_RANK_TOLERANCE = 1e-11


def forecast_last_day(
    loads: DataFrame, min_history: int = MIN_HISTORY_HOURS
) -> DataFrame:
    """Forecast each meter's last 24 hours from its earlier loads, with their mean as a baseline.

    The forecast for an hour is the median historical load at that hour of the day and the two
    adjacent hours. Including adjacent hours reduces variance when the history is only a few days.
    """
    meter_window = Window.partitionBy("meter_id")
    age_hours = F.max(hour_number("hour_start")).over(meter_window) - hour_number(
        "hour_start"
    )
    is_history = isnotnull("past_kw")
    hour_offsets = when(is_history, lit([-1, 0, 1])).otherwise(lit([0]))
    median_load = median("past_kw").over(Window.partitionBy("meter_id", "informs_hour"))
    return (
        loads.withColumn("past_kw", when(age_hours >= HOURS_PER_DAY, col("load_kw")))
        .withColumns(
            {
                "history": count("past_kw").over(meter_window),
                "baseline_kw": avg("past_kw").over(meter_window),
            }
        )
        .filter(col("history") >= min_history)
        .withColumn("shift", explode(hour_offsets))
        .withColumn(
            "informs_hour", pmod(hour("hour_start") + col("shift"), HOURS_PER_DAY)
        )
        .withColumn("forecast_kw", coalesce(median_load, "baseline_kw"))
        .filter(~is_history)
        .withColumnRenamed("load_kw", "actual_kw")
        .select("meter_id", "hour_start", "actual_kw", "baseline_kw", "forecast_kw")
    )


def build_lagged_examples(loads: DataFrame) -> DataFrame:
    """Add per-meter 1-hour and 24-hour lags and a peak flag, dropping rows missing either lag."""
    time_window = Window.partitionBy("meter_id").orderBy("hour_number")
    lags = {
        f"lag_{hours}": first("load_kw").over(time_window.rangeBetween(-hours, -hours))
        for hours in (1, HOURS_PER_DAY)
    }
    return (
        loads.withColumn("hour_number", hour_number("hour_start"))
        .withColumns(lags)
        .dropna(subset=list(lags))
        .withColumn("peak", in_peak(hour("hour_start")).cast("double"))
    )


def fit_lagged_regression(loads: DataFrame) -> DataFrame:
    """Fit least squares on `build_lagged_examples`, holding out the latest year for testing.

    The fit and its squared errors depend only on the moments of the training and test sets, which
    are computed in one pass. The result is empty unless there is a unique solution.
    """
    examples = build_lagged_examples(loads).withColumn("year", year("hour_start"))
    latest_year = F.max("year").over(Window.partitionBy())
    yearly_moments = compute_cell_moments(examples, ["year"], _VARIABLES).withColumn(
        "is_test", col("year") == latest_year
    )
    pooled_moments = pool_moments(yearly_moments, ["is_test"], [], _VARIABLES)
    splits = {row.is_test: row for row in pooled_moments.collect()}
    report = (
        _fit_least_squares(splits[False], splits[True]) if len(splits) == 2 else None
    )
    return create_local_dataframe(
        loads.sparkSession, [report] if report else [], _LAGGED_SCHEMA
    )


def _moments_to_arrays(moments: Row) -> tuple[np.ndarray, np.ndarray]:
    means = np.array([moments[mean_of(name)] for name in _VARIABLES])
    return means, np.array(
        [[moments[covariance_of(a, b)] for b in _VARIABLES] for a in _VARIABLES]
    )


def _is_full_rank(means: np.ndarray, covariance: np.ndarray) -> bool:
    stds = np.sqrt(np.diag(covariance))
    if not np.all(np.isfinite(stds) & (stds > _RANK_TOLERANCE * np.abs(means))):
        return False
    return np.linalg.eigvalsh(covariance / np.outer(stds, stds))[0] > _RANK_TOLERANCE


def _rmse(moments: Row, intercept: float, weights: np.ndarray) -> float:
    means, covariance = _moments_to_arrays(moments)
    error_coefs = np.append(weights, -1.0)
    return math.sqrt(
        max(error_coefs @ covariance @ error_coefs, 0.0)
        + (intercept + error_coefs @ means) ** 2
    )


def _fit_least_squares(train: Row, test: Row) -> dict[str, float] | None:
    means, covariance = _moments_to_arrays(train)
    if not _is_full_rank(means[:-1], covariance[:-1, :-1]):
        return None
    weights = np.linalg.solve(covariance[:-1, :-1], covariance[:-1, -1])
    intercept = means[-1] - weights @ means[:-1]
    persistence_weights = np.array([float(name == "lag_1") for name in _PREDICTORS])
    return {
        "train_rows": train.readings,
        "test_rows": test.readings,
        "intercept": intercept,
        **{
            f"w_{name}": weight
            for name, weight in zip(_PREDICTORS, weights, strict=True)
        },
        "rmse": _rmse(test, intercept, weights),
        "persistence_rmse": _rmse(test, 0.0, persistence_weights),
    }
