"""A ridge regression model for nonlinear daily and seasonal load curves.

Instead of one slope per feature, it learns a coefficient for each hour, month and so on, and for
selected interactions. The ridge penalty shrinks the coefficients of rare categories towards zero.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from loadlens.columns import FEATURES, POWER
from loadlens.errors import EmptyTrainingSetError
from loadlens.operators.joins import join_lookup
from loadlens.operators.moments import mean_of, pool_moments, variance_of
from loadlens.sources.folders import checkpoint

# Each expression is one-hot encoded, so every distinct value gets its own coefficient.
PATTERNS = {
    "daily": "hour",
    "weekly": "day_of_week",
    "seasonal": "month",
    "trend": "year * 12 + month",
    "weekend_daily": "hour * 2 + int(day_of_week IN (1, 7))",
    "seasonal_daily": "hour * 4 + (month % 12) DIV 3",
}

# Ridge penalty strength, expressed as a number of pseudo-observations with zero effect.
PRIOR_READINGS = 20


def fit_curves(cells: DataFrame) -> PipelineModel:
    """Fit on mean power per cell, weighted by count, which is equivalent to fitting on all readings."""
    variance_col = variance_of(POWER)
    cell_means_df = cells.withColumn(variance_col, lit(0.0))
    moments = pool_moments(cell_means_df, [], []).first()
    if moments.readings == 0:
        raise EmptyTrainingSetError((*FEATURES, POWER))
    patterns_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in PATTERNS.items()
    )
    index_cols = [f"{name}_index" for name in PATTERNS]
    indicator_cols = [f"{name}_indicators" for name in PATTERNS]
    stages = [
        SQLTransformer(statement=f"SELECT *, {patterns_sql} FROM __THIS__"),
        StringIndexer(
            inputCols=list(PATTERNS),
            outputCols=index_cols,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=indicator_cols),
        VectorAssembler(inputCols=indicator_cols, outputCol="features"),
        # Rescale regParam: Spark ML averages the loss and divides the penalty by the label's stddev.
        LinearRegression(
            labelCol=mean_of(POWER),
            weightCol="readings",
            regParam=PRIOR_READINGS
            * math.sqrt(moments[variance_col])
            / moments.readings,
            standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(cells)


def predict(readings: DataFrame, model: PipelineModel, cells: DataFrame) -> DataFrame:
    """Add ``prediction`` by scoring each distinct cell once and joining the results to the readings."""
    join_key = struct(*FEATURES).alias("_cell")
    scored_cells_df = model.transform(cells.select(*FEATURES).distinct())
    lookup_df = checkpoint(scored_cells_df.select(join_key, "prediction"))
    return join_lookup(readings.select("*", join_key), lookup_df, "_cell").drop("_cell")
