"""Feature ablation: measure feature importance by refitting with features removed or added."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, get, lit

from loadlens.columns import FEATURES, MEASURES, POWER
from loadlens.functions.calendar import season_name
from loadlens.models import descent
from loadlens.models.elastic_net import ElasticNet
from loadlens.models.linear import LinearModel, Term
from loadlens.models.scoring import compare_models
from loadlens.operators.moments import (
    compute_cell_moments,
    covariance_of,
    mean_of,
    pool_moments,
)

SEASON_FLAGS = {
    f"is_{season.lower()}": season for season in ("Winter", "Spring", "Summer", "Fall")
}
FEATURE_SETS = {
    "calendar": FEATURES,
    **{
        f"without_{name}": tuple(other for other in FEATURES if other != name)
        for name in FEATURES
    },
    "with_day_of_month": (*FEATURES, "day_of_month"),
    "with_season": (*FEATURES, *SEASON_FLAGS),
    "with_measures": (*FEATURES, *(name for name in MEASURES if name != POWER)),
}


def score_feature_sets(
    train_df: DataFrame,
    test_df: DataFrame,
    sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    params: ElasticNet = ElasticNet(),
) -> DataFrame:
    """Fit one model per feature set and return its test metrics, or no rows if either split is empty.

    Each split is scanned once. All models are fitted from submatrices of one covariance matrix.
    """
    calendar_cols = [*FEATURES, "day_of_month"]
    cells = _with_season_flags(compute_cell_moments(train_df, calendar_cols, MEASURES))
    moments = pool_moments(cells, [], [*calendar_cols, *SEASON_FLAGS], MEASURES).first()
    models = [
        _fit_from_moments(moments, features, params, i)
        for i, features in enumerate(sets.values())
        if moments.readings
    ]
    return compare_models(_with_season_flags(test_df), [models]).select(
        get(lit(list(sets)), col("model_id").cast("int")).alias("feature_set"),
        lit(moments.readings).cast("bigint").alias("train_rows"),
        col("readings").alias("test_rows"),
        "rmse",
        "mae",
        "r2",
    )


def _with_season_flags(df: DataFrame) -> DataFrame:
    season = season_name("month")
    return df.withColumns(
        {flag: (season == name).cast("int") for flag, name in SEASON_FLAGS.items()}
    )


def _fit_from_moments(
    moments: Row, features: Sequence[str], params: ElasticNet, model_id: int
) -> LinearModel:
    variables = (*features, POWER)
    covariance = np.array(
        [moments[covariance_of(a, b)] for a in variables for b in variables]
    )
    solver_args = (covariance, moments.readings, params.penalty, params.l1_share)
    (solution,) = descent.solve_batch(
        *(pa.array([arg]) for arg in solver_args)
    ).to_pylist()
    means = (moments[mean_of(name)] for name in features)
    terms = tuple(map(Term, features, means, solution["stds"], solution["weights"]))
    return LinearModel(moments[mean_of(POWER)], terms, moments.readings, model_id)
