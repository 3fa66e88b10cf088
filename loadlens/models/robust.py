"""Huber regression for the calendar model, limiting the influence of surges and faulty values.

Spark ML's Huber regression estimates the threshold along with the weights; here it is fixed in kW.
The solver uses damped Newton steps. Each step is one Spark aggregation that returns a single row,
run over readings pre-aggregated into counts per combination of features and power.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    flatten,
    greatest,
    least,
    lit,
    percentile_approx,
    transform,
    when,
)

from loadlens.columns import FEATURES, POWER
from loadlens.models.elastic_net import fit_scaling
from loadlens.models.linear import LinearModel
from loadlens.sources.folders import checkpoint, scratch_folder
from loadlens.sources.sinks import write_parquet

THRESHOLD_KW = 1.0
MAX_STEPS = 200

# Converged when a full Newton step's predicted decrease is below this fraction of the loss.
_TOLERANCE = 1e-8
_NEGLIGIBLE_LOSS = 1e-22
_MIN_DAMPING = 1e-8
_DAMPING_FACTOR = 10


@dataclass(frozen=True)
class _LossState:
    """The mean loss, negative gradient and curvature at given coefficients (intercept first)."""

    coefficients: np.ndarray
    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return a step between Newton (damping 0) and IRLS (damping 1, always reduces the loss)."""
        curvature = self.inlier_curvature + damping * self.outlier_curvature
        return np.linalg.pinv(curvature, 1e-13, hermitian=True) @ self.descent


def fit_huber(
    readings: DataFrame, threshold: float = THRESHOLD_KW
) -> tuple[LinearModel, float] | None:
    """Minimise the mean Huber loss and return the model and its loss, or None for empty input."""
    power_counts = readings.groupBy(*FEATURES, POWER).agg(count("*").alias("readings"))
    with scratch_folder(readings.sparkSession) as temp_dir:
        return _minimise_huber_loss(write_parquet(power_counts, temp_dir), threshold)


def _minimise_huber_loss(
    power_counts: DataFrame, threshold: float
) -> tuple[LinearModel, float] | None:
    # Initialise with the median of the cell medians: it is robust to outliers, and the medians
    # come from the same aggregation as the cell counts.
    median_power = percentile_approx(POWER, 0.5, 100).alias(POWER)
    cells = checkpoint(
        power_counts.groupBy(*FEATURES).agg(
            F.sum("readings").alias("readings"), median_power
        )
    )
    initial_intercept = cells.agg(median_power).first()[0]
    if initial_intercept is None:
        return None
    scaling = fit_scaling(cells)
    trainable_mask = np.array([True] + [term.std > 0 for term in scaling.terms])

    best = _evaluate_loss(
        power_counts,
        scaling,
        np.array([initial_intercept] + [0.0] * len(FEATURES)),
        threshold,
    )
    damping = 1 / _DAMPING_FACTOR**2
    for _ in range(MAX_STEPS):
        predicted_decrease = best.descent @ best.step(_MIN_DAMPING)
        if predicted_decrease <= max(
            _TOLERANCE * min(best.loss, threshold**2), _NEGLIGIBLE_LOSS
        ):
            break
        step = best.step(damping) * trainable_mask
        trial = _evaluate_loss(
            power_counts, scaling, best.coefficients + step, threshold
        )
        # With an extreme outlier, floating-point rounding can hide a decrease in the loss.
        # A negative directional derivative at the trial point still proves that it decreased.
        if trial.loss < best.loss or trial.descent @ step > 0:
            best = trial
            damping = max(damping / _DAMPING_FACTOR, _MIN_DAMPING)
        elif damping < 1:
            damping = min(damping * _DAMPING_FACTOR, 1)
        else:
            break
    else:
        raise RuntimeError(f"The robust fit did not settle within {MAX_STEPS} steps")
    return scaling.with_weights(best.coefficients[0], best.coefficients[1:]), best.loss


def _evaluate_loss(
    power_counts: DataFrame,
    scaling: LinearModel,
    coefficients: np.ndarray,
    threshold: float,
) -> _LossState:
    model = scaling.with_weights(coefficients[0], coefficients[1:])
    residual = col("residual")
    weight = col("readings") / scaling.readings
    clipped_residual = greatest(least(residual, lit(threshold)), lit(-threshold))
    is_inlier = F.abs(residual) <= threshold
    cells = (
        power_counts.withColumn("residual", col(POWER) - model.prediction())
        .groupBy(*FEATURES)
        .agg(
            F.sum(weight * clipped_residual * (residual - clipped_residual / 2)).alias(
                "loss"
            ),
            F.sum(weight * clipped_residual).alias("pull"),
            F.sum(when(is_inlier, weight).otherwise(0.0)).alias("inliers"),
            F.sum(
                when(is_inlier, 0.0).otherwise(weight * clipped_residual / residual)
            ).alias("outliers"),
        )
        .withColumn(
            "inputs", array(lit(1.0), *(term.scaled() for term in scaling.terms))
        )
    )
    outer_product = flatten(
        transform("inputs", lambda a: transform("inputs", lambda b: a * b))
    )

    def weighted_sum(values: Column, weight_col: str) -> Column:
        return Summarizer.sum(
            array_to_vector(transform(values, lambda v: v * col(weight_col)))
        )

    loss, negative_gradient, *curvatures = cells.agg(
        F.sum("loss"),
        weighted_sum(col("inputs"), "pull"),
        weighted_sum(outer_product, "inliers"),
        weighted_sum(outer_product, "outliers"),
    ).first()
    matrix_shape = (len(coefficients),) * 2
    return _LossState(
        coefficients,
        loss,
        negative_gradient.toArray(),
        *(c.toArray().reshape(matrix_shape) for c in curvatures),
    )
