"""Aggregate expressions for error metrics and for variances that can be pooled across subgroups."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop, when

from loadlens.functions import ColumnOrName, as_column


def error_metrics(
    actual: ColumnOrName, predicted: ColumnOrName, *names: str
) -> list[Column]:
    """Return single-pass aggregates for the requested metrics: ``bias``, ``rmse``, ``mae`` or ``r2``.

    Error is defined as actual minus predicted. ``r2`` is null when all actual values are equal.
    """
    error = as_column(actual) - as_column(predicted)
    mse = avg(error * error)
    has_variance = F.min(actual) < F.max(actual)
    metrics = {
        "bias": avg(error),
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "r2": when(has_variance, 1 - try_divide(mse, var_pop(actual))),
    }
    return [metrics[name].alias(name) for name in names]


def power_totals(power: ColumnOrName) -> list[Column]:
    """Return count, sum and max aggregates for a group of power readings."""
    return [
        F.count(power).alias("readings"),
        F.sum(power).alias("total_power"),
        F.max(power).alias("max_power"),
    ]


def merge_power_totals() -> list[Column]:
    """Return aggregates that merge `power_totals` rows and compute the mean over all their readings."""
    return [
        F.sum("readings").alias("readings"),
        F.sum("total_power").alias("total_power"),
        (F.sum("total_power") / F.sum("readings")).alias("avg_power"),
        F.max("max_power").alias("max_power"),
    ]


def power_summary(power: ColumnOrName) -> list[Column]:
    """Return `power_totals` plus variance and min power, all of which merge exactly across groups."""
    return [
        *power_totals(power),
        var_pop(power).alias("power_variance"),
        F.min(power).alias("min_power"),
    ]


def subgroup_mean() -> Column:
    """Return the mean power of one `power_summary` row."""
    return col("total_power") / col("readings")


def pooled_mean(window: WindowSpec) -> Column:
    """Return the pooled mean power of all `power_summary` rows in a window."""
    return F.sum("total_power").over(window) / F.sum("readings").over(window)


def sum_squared_deviations(mean: ColumnOrName) -> Column:
    """Return the sum of squared deviations from ``mean`` for the readings in a `power_summary` row."""
    mean_diff = subgroup_mean() - as_column(mean)
    return col("readings") * (col("power_variance") + mean_diff * mean_diff)


def sample_stddev(sum_squares: Column, count: Column) -> Column:
    """Compute the sample standard deviation from summed squared deviations; null for a single value."""
    return sqrt(try_divide(sum_squares, count - 1))
