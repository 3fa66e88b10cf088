"""Two-stage means and covariances: within cells (rows with equal features), then pooled across cells.

The calendar features have at most 2,016 combinations a year, so the first stage aggregates any
number of readings into a few thousand rows, mostly before the shuffle. Those rows are sufficient
statistics for exact linear models and correlations. Both stages use deviations rather than raw
sums of squares, and a constant variable gets a variance of exactly zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, max_by, struct

from loadlens.columns import POWER


def mean_of(variable: str) -> str:
    """Return the column name for a variable's mean."""
    return f"mean_{variable}"


def covariance_of(first: str, second: str) -> str:
    """Return the column name for two variables' population covariance."""
    return "cov_" + "_with_".join(sorted((first, second)))


def variance_of(variable: str) -> str:
    """Return the column name for a variable's population variance."""
    return covariance_of(variable, variable)


def compute_cell_moments(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = (POWER,)
) -> DataFrame:
    """Compute the ``readings`` count and the measures' means and covariances, grouped by ``keys``."""
    means = [
        f"if(min({m}) = max({m}), min({m}), avg({m})) AS {mean_of(m)}" for m in measures
    ]
    covariances = [
        f"covar_pop({a}, {b}) AS {covariance_of(a, b)}"
        for a, b in combinations_with_replacement(measures, 2)
    ]
    return df.groupBy(*keys).agg(
        *map(expr, ["count(*) AS readings", *means, *covariances])
    )


def pool_moments(
    cells: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    measures: Sequence[str] = (POWER,),
) -> DataFrame:
    """Pool the cells into count-weighted moments of the features and measures, grouped by ``keys``.

    The features must be among the cells' grouping keys. Without keys there is always one row.
    Values are centred on the largest cell, which cannot be many standard deviations from the mean.
    """
    columns = {name: name for name in features} | {
        name: mean_of(name) for name in measures
    }
    largest_cell = max_by(struct(*columns.values()), "readings").over(
        Window.partitionBy(*keys)
    )
    offsets = {
        name: f"double({column} - _fullest.{column})"
        for name, column in columns.items()
    }

    def weighted_mean_sql(expression: str) -> str:
        return f"(sum(readings * ({expression})) / sum(readings))"

    def covariance_sql(a: str, b: str) -> str:
        within_cell = covariance_of(a, b) if a in measures and b in measures else "0"
        shifted_moment = weighted_mean_sql(
            f"{offsets[a]} * {offsets[b]} + {within_cell}"
        )
        return f"{shifted_moment} - {weighted_mean_sql(offsets[a])} * {weighted_mean_sql(offsets[b])}"

    aggregates = [
        "coalesce(sum(readings), 0) AS readings",
        *(
            f"first(_fullest.{column}) + {weighted_mean_sql(offsets[name])} AS {mean_of(name)}"
            for name, column in columns.items()
        ),
        *(
            f"{covariance_sql(a, b)} AS {covariance_of(a, b)}"
            for a, b in combinations_with_replacement(columns, 2)
        ),
    ]
    return (
        cells.withColumn("_fullest", largest_cell)
        .groupBy(*keys)
        .agg(*map(expr, aggregates))
    )


def compute_correlations(
    df: DataFrame, features: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation for each pair of variables; null where either is constant."""
    pairs = [
        f"'{a}', '{b}', readings, "
        f"try_divide({covariance_of(a, b)}, sqrt({variance_of(a)}) * sqrt({variance_of(b)}))"
        for a, b in combinations(sorted((*features, *measures)), 2)
    ]
    pooled = pool_moments(
        compute_cell_moments(df, features, measures), [], features, measures
    )
    stacked = pooled.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)})")
    return stacked.toDF("variable_a", "variable_b", "readings", "correlation")
