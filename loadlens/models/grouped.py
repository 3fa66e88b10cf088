"""Fit the calendar model for many groups in one job: per household, per fold or per year.

Spark ML fits one model per job. This module instead aggregates each group to a 6 x 6 covariance
matrix, regardless of its size, and solves the resulting problems in batches on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product, starmap

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
)

from loadlens.columns import FEATURES, POWER
from loadlens.models import descent
from loadlens.models.elastic_net import ElasticNet
from loadlens.operators.moments import (
    compute_cell_moments,
    covariance_of,
    mean_of,
    pool_moments,
)

cloudpickle.register_pickle_by_value(descent)

MIN_HOUSEHOLD_READINGS = 50


def fit_groups(
    cells: DataFrame,
    group_key: str,
    param_grid: Sequence[ElasticNet] = (ElasticNet(),),
    min_readings: int = 1,
) -> DataFrame:
    """Fit one model per ``group_key`` value and ``param_grid`` entry, running each to convergence.

    Returns the group key, ``penalty``, ``l1_share``, ``readings``, the training ``rmse``, and
    ``intercept`` and ``terms`` in the saved model schema.
    """
    param_structs = [
        struct(
            lit(float(params.penalty)).alias("penalty"),
            lit(float(params.l1_share)).alias("l1_share"),
        )
        for params in param_grid
    ]
    covariance = array(*starmap(covariance_of, product((*FEATURES, POWER), repeat=2)))
    solve_udf = arrow_udf(descent.solve_batch, descent.SOLUTION_TYPE)
    terms = arrays_zip(
        lit(list(FEATURES)).alias("feature"),
        array(*map(mean_of, FEATURES)).alias("mean"),
        col("solution.stds").alias("std"),
        col("solution.weights").alias("weight"),
    )
    intercept = col(mean_of(POWER)).alias("intercept")
    return (
        pool_moments(cells, [group_key], FEATURES)
        .filter(col("readings") >= min_readings)
        .select("*", inline(array(*param_structs)))
        .withColumn(
            "solution", solve_udf(covariance, "readings", "penalty", "l1_share")
        )
        .withColumn("terms", terms)
        .select(
            group_key,
            "penalty",
            "l1_share",
            "readings",
            "solution.rmse",
            intercept,
            "terms",
        )
    )


def score_by_group(
    readings: DataFrame, models_df: DataFrame, group_key: str
) -> DataFrame:
    """Join each reading to its group's models and add each model's ``prediction``.

    The models are broadcast, so ``group_key`` must have low cardinality bounded by the calendar,
    such as a fold or a year.
    """
    # Flatten the coefficients into columns before the join to avoid unpacking the terms per reading.
    terms = {name: col("terms")[index] for index, name in enumerate(FEATURES)}
    means = {f"_mean_{name}": term["mean"] for name, term in terms.items()}
    slopes = {
        f"_slope_{name}": coalesce(try_divide(term["weight"], term["std"]), lit(0.0))
        for name, term in terms.items()
    }
    coefficients_df = models_df.withColumns(means | slopes).withColumnRenamed(
        "readings", "train_rows"
    )
    contributions = (
        col(f"_slope_{name}") * (col(name) - col(f"_mean_{name}")) for name in terms
    )
    return (
        readings.join(broadcast(coefficients_df.drop("terms", "rmse")), group_key)
        .withColumn("prediction", sum(contributions, col("intercept")))
        .drop(*means, *slopes)
    )


def fit_households(readings: DataFrame, params: ElasticNet = ElasticNet()) -> DataFrame:
    """Fit an independent model for each meter with at least `MIN_HOUSEHOLD_READINGS` readings."""
    cells = compute_cell_moments(readings, ["meter_id", *FEATURES])
    return fit_groups(cells, "meter_id", [params], MIN_HOUSEHOLD_READINGS)
