"""The linear model as a standard Spark ML pipeline, for any numeric features and any target.

Use this when features are continuous, so readings cannot be pre-aggregated into cells, or when
another application expects a ``PipelineModel`` directory. Fitting scans the input twice.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from loadlens.columns import FEATURES, SUPPORTED_FEATURES, POWER
from loadlens.errors import InputError, EmptyTrainingSetError
from loadlens.models.elastic_net import ElasticNet
from loadlens.models.linear import LinearModel, Term
from loadlens.operators.readings import complete
from loadlens.sources.folders import has_entries


def build_estimator(
    features: Sequence[str] = FEATURES,
    target: str = POWER,
    settings: ElasticNet = ElasticNet(),
) -> Pipeline:
    """Build a pipeline that assembles and standardises features, then fits a linear regression."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            StandardScaler(
                inputCol="features", outputCol="scaled_features", withMean=True
            ),
            LinearRegression(
                featuresCol="scaled_features",
                labelCol=target,
                regParam=settings.penalty,
                elasticNetParam=settings.l1_share,
                maxIter=settings.max_iterations,
                standardization=False,
            ),
        ]
    )


def fit(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    target: str = POWER,
    settings: ElasticNet = ElasticNet(),
) -> PipelineModel:
    """Fit the pipeline on rows whose features and target are all finite."""
    columns = [*features, target]
    train_df = complete(df.select(*columns), columns)
    if train_df.isEmpty():
        raise EmptyTrainingSetError(columns)
    return build_estimator(features, target, settings).fit(train_df)


def save(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, overwriting any pipeline at ``path``."""
    model.write().overwrite().save(path)


def load(spark: SparkSession, path: str) -> PipelineModel | None:
    """Load the fitted pipeline at ``path``, if any. A partially saved pipeline raises an error."""
    return (
        PipelineModel.load(path)
        if has_entries(spark, posixpath.join(path, "metadata"))
        else None
    )


def read_linear_model(spark: SparkSession, path: str) -> LinearModel:
    """Load a pipeline with assembler, scaler and regression stages as a `LinearModel`.

    The pipeline may have been trained externally. Its inputs are matched to the library's columns
    ignoring case and underscores, so ``DayOfWeek`` maps to ``day_of_week``.
    """
    model = load(spark, path)
    if model is None:
        raise InputError(f"There is no model folder at {path}")
    if [type(stage) for stage in model.stages] != [
        VectorAssembler,
        StandardScalerModel,
        LinearRegressionModel,
    ]:
        raise InputError(
            f"{path} is not an assembler, a standard scaler and a linear regression"
        )
    column_lookup = {_normalize_name(name): name for name in SUPPORTED_FEATURES}
    input_cols = model.stages[0].getInputCols()
    if unmatched := [
        name for name in input_cols if _normalize_name(name) not in column_lookup
    ]:
        raise InputError(
            f"No column of the processed readings matches {', '.join(unmatched)} in {path}"
        )
    return to_linear_model(
        model, [column_lookup[_normalize_name(name)] for name in input_cols]
    )


def _normalize_name(name: str) -> str:
    return "".join(filter(str.isalnum, name.lower()))


def to_linear_model(
    model: PipelineModel, features: Sequence[str] | None = None
) -> LinearModel:
    """Convert a fitted pipeline to a `LinearModel`, which scores without building vectors.

    Args:
        features: Replacement names for the pipeline's input columns, in order. Defaults to the
            names used in training.
    """
    assembler, scaler, regression = model.stages
    terms = tuple(
        Term(
            name,
            float(scaler.mean[index]) if scaler.getWithMean() else 0.0,
            float(scaler.std[index]) if scaler.getWithStd() else 1.0,
            float(regression.coefficients[index]),
        )
        for index, name in enumerate(features or assembler.getInputCols())
    )
    return LinearModel(regression.intercept, terms)
