"""The calendar model: an elastic net regression of power on five standardised calendar features.

`training_cells` aggregates the readings in a single scan. Scaling parameters and weights are both
computed from these aggregates and match those of a fit on the individual readings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, sqrt, struct

from loadlens.columns import FEATURES, POWER
from loadlens.errors import InputError, EmptyTrainingSetError
from loadlens.models.linear import LinearModel, Term
from loadlens.operators.moments import compute_cell_moments, mean_of, variance_of
from loadlens.sources.folders import checkpoint

_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ElasticNet:
    """Elastic net hyperparameters.

    The weights w minimise ``MSE/2 + penalty * (l1_share * sum|w| + (1 - l1_share) * sum(w^2)/2s)``,
    where s is the population standard deviation of power.
    """

    penalty: float = 0.1
    l1_share: float = 0.5
    max_iterations: int = 100

    def __post_init__(self) -> None:
        if self.penalty < 0 or not 0 <= self.l1_share <= 1 or self.max_iterations < 1:
            raise InputError(f"Settings out of range: {self}")


def training_cells(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute and checkpoint the moments of power, grouped by ``keys`` and the features."""
    return checkpoint(compute_cell_moments(readings, [*keys, *FEATURES]))


def fit_scaling(cells: DataFrame) -> LinearModel:
    """Return a zero-weight model holding each feature's mean and sample standard deviation.

    ``cells`` needs only the features and the ``readings`` count for each combination. These are
    integers, so their sums are exact and a constant feature has exactly zero variance.
    """
    weight = col("readings").cast("decimal(20, 0)")
    sum_exprs = [
        struct(F.sum(weight * col(name)), F.sum(weight * col(name) * col(name)))
        for name in FEATURES
    ]
    count, *feature_sums = cells.agg(F.sum("readings"), *sum_exprs).first()
    if not count:
        raise EmptyTrainingSetError((*FEATURES, POWER))
    terms = tuple(
        _scaling_term(name, count, int(total), int(sum_squares))
        for name, (total, sum_squares) in zip(FEATURES, feature_sums, strict=True)
    )
    return LinearModel(0.0, terms, count)


def _scaling_term(feature: str, count: int, total: int, sum_squares: int) -> Term:
    variance = (count * sum_squares - total**2) / (count * max(count - 1, 1))
    return Term(feature, total / count, math.sqrt(variance))


def standardize(df: DataFrame, scaler: LinearModel) -> DataFrame:
    """Add each feature, centred and scaled, as ``z_<feature>``."""
    return df.withColumns({f"z_{term.feature}": term.scaled() for term in scaler.terms})


def fit(cells: DataFrame, params: ElasticNet = ElasticNet()) -> LinearModel:
    """Fit the model with Spark ML.

    Each cell is expanded into two weighted points, one standard deviation above and below its mean
    power. This preserves its count, mean and variance, and so the squared error for any coefficients.
    """
    scaler = fit_scaling(cells)
    mean = col(mean_of(POWER))
    std = sqrt(variance_of(POWER))
    train_df = (
        standardize(cells, scaler)
        .withColumn("weight", col("readings") / 2)
        .withColumn("label", explode(array(mean - std, mean + std)))
    )
    assembler = VectorAssembler(
        inputCols=[f"z_{name}" for name in FEATURES], outputCol="features"
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=params.penalty,
        elasticNetParam=params.l1_share,
        maxIter=params.max_iterations,
        tol=_TOLERANCE,
        standardization=False,
    )
    model = regression.fit(assembler.transform(train_df))
    return scaler.with_weights(model.intercept, model.coefficients.toArray())
