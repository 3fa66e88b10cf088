"""Model selection and evaluation of the calendar model on held-out readings.

Each method scans the readings twice, regardless of the number of models: once to aggregate the
training cells shared by all fits, and once to compute error metrics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, col, count, explode, lit

from loadlens.columns import POWER
from loadlens.functions.statistics import error_metrics
from loadlens.models.elastic_net import ElasticNet, fit, training_cells
from loadlens.models.grouped import fit_groups, score_by_group
from loadlens.models.linear import LinearModel
from loadlens.models.scoring import compare_models
from loadlens.sources.tables import create_local_dataframe

FOLDS = 5
PENALTIES = (0.01, 0.1, 1.0)
L1_SHARES = (0.0, 0.5, 1.0)
GRID = tuple(
    ElasticNet(penalty, l1_share) for penalty in PENALTIES for l1_share in L1_SHARES
)

_MIN_IMPROVEMENT = 1e-9

_SCORES_SCHEMA = (
    "penalty double, l1_share double, cv_rmse double, cv_mae double, is_best boolean"
)
_COMPARISON_SCHEMA = """
    role string, readings bigint, rmse double, mae double, r2 double, is_chosen boolean"""


def tune_hyperparameters(
    readings: DataFrame, param_grid: Sequence[ElasticNet] = GRID, num_folds: int = FOLDS
) -> tuple[DataFrame, LinearModel | None]:
    """Run a cross-validated grid search and refit on all readings with the best parameters.

    Folds are assigned by day of the month, so correlated readings from one day do not leak between
    training and validation. With fewer than two non-empty folds, no scores or model are returned.
    """
    with_folds = readings.withColumn("fold", col("day_of_month") % num_folds)
    cells = training_cells(with_folds, "fold")
    other_folds = array_except(lit(list(range(num_folds))), array("fold"))
    models = fit_groups(
        cells.withColumn("fold", explode(other_folds)), "fold", param_grid
    )
    scores = (
        score_by_group(with_folds, models, "fold")
        .groupBy("penalty", "l1_share")
        .agg(*error_metrics(POWER, "prediction", "rmse", "mae"))
        .withColumnsRenamed({"rmse": "cv_rmse", "mae": "cv_mae"})
        .collect()
    )
    best = min(sorted(scores), key=lambda score: score.cv_rmse, default=None)
    cv_results = [
        score.asDict() | {"is_best": score is best} for score in sorted(scores)
    ]
    model = (
        None if best is None else fit(cells, ElasticNet(best.penalty, best.l1_share))
    )
    return (
        create_local_dataframe(readings.sparkSession, cv_results, _SCORES_SCHEMA),
        model,
    )


def backtest(readings: DataFrame, settings: ElasticNet = ElasticNet()) -> DataFrame:
    """Run an expanding-window backtest by year, with the training mean as a baseline.

    Each year after the first is scored by a model trained on all earlier years.
    """
    cells = training_cells(readings)
    years = sorted(year for (year,) in cells.select("year").distinct().collect())
    later_years = F.filter(
        lit(years).cast("array<int>"), lambda year: year > col("year")
    )
    cells_by_test_year = cells.withColumn("test_year", explode(later_years))
    models = fit_groups(cells_by_test_year, "test_year", [settings])
    (baseline_rmse,) = error_metrics(POWER, "intercept", "rmse")
    return (
        score_by_group(
            readings.withColumn("test_year", col("year")), models, "test_year"
        )
        .groupBy("test_year", "train_rows")
        .agg(
            count("*").alias("test_rows"),
            *error_metrics(POWER, "prediction", "rmse", "mae"),
            baseline_rmse.alias("baseline_rmse"),
        )
    )


@dataclass(frozen=True)
class ComparisonResult:
    """Result of `evaluate_challenger`: one row per model, the selected model and its test metrics."""

    rows: DataFrame
    model: LinearModel
    metrics: dict[str, float | None]
    is_new: bool


def evaluate_challenger(
    train: DataFrame, test: DataFrame, incumbent: LinearModel | None
) -> ComparisonResult:
    """Fit a challenger and compare it with the incumbent on the same test set.

    The incumbent is retained unless the challenger's RMSE is lower by more than rounding error, or
    only the challenger has a finite RMSE.
    """
    models = {"challenger": fit(training_cells(train))}
    if incumbent is not None:
        models = {"incumbent": incumbent} | models
    roles = list(models)
    candidates = [
        replace(models[role], model_id=index) for index, role in enumerate(roles)
    ]
    scores = {
        roles[row.model_id]: row.asDict()
        for row in compare_models(test, [candidates]).collect()
    }
    rmse_by_role = {
        role: score["rmse"]
        for role, score in scores.items()
        if math.isfinite(score["rmse"])
    }
    rmse_multipliers = {"incumbent": 1, "challenger": 1 + _MIN_IMPROVEMENT}
    best_role = min(
        roles,
        key=lambda role: rmse_by_role.get(role, math.inf) * rmse_multipliers[role],
    )
    rows = [
        scores.get(role, {}) | {"role": role, "is_chosen": role == best_role}
        for role in roles
    ]
    comparison = create_local_dataframe(train.sparkSession, rows, _COMPARISON_SCHEMA)
    return ComparisonResult(
        comparison,
        models[best_role],
        scores.get(best_role, {}),
        best_role == "challenger",
    )
