"""Linear power model and its serialisation as a row in the ``saved_models`` schema.

A model has only a few coefficients, so scoring is a plain column expression. It needs no joins,
vectors or Python UDFs, and works on streaming DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit

from loadlens.columns import FEATURES, SUPPORTED_FEATURES
from loadlens.sources.sinks import is_written, mark_written, write_parquet
from loadlens.sources.tables import SCHEMAS, create_local_dataframe

MODEL_SCHEMA = f"{SCHEMAS['saved_models']}, readings bigint"
INTERCEPT = "intercept"

# Models are inlined into Spark's generated code, so a long history is applied in batches.
MODELS_PER_PASS = 16


@dataclass(frozen=True, order=True)
class Term:
    """A feature's scaling parameters and the weight of the standardised feature."""

    feature: str
    mean: float
    std: float
    weight: float = 0.0

    def is_sound(self) -> bool:
        """Return whether the mean, standard deviation and weight are all non-null and finite."""
        values = (self.mean, self.std, self.weight)
        return all(value is not None and math.isfinite(value) for value in values)

    def scaled(self) -> Column:
        """Return the standardised feature, or 0 if it had zero variance."""
        return (col(self.feature) - self.mean) / self.std if self.std else lit(0.0)


@dataclass(frozen=True)
class LinearModel:
    """A model with an intercept in kW, one term per feature, and an optional training row count."""

    intercept: float
    terms: tuple[Term, ...]
    readings: int | None = None
    model_id: int = 0
    saved_at: datetime | None = None

    @classmethod
    def from_row(cls, row: Row, features: Collection[str] | None = None) -> LinearModel:
        """Deserialise a model, dropping terms that are invalid or not in ``features``.

        ``features`` defaults to `FEATURES` for ``saved_models`` rows, and to `SUPPORTED_FEATURES`
        for rows written by this library, which are identified by a non-null ``readings`` count.
        """
        fields = row.asDict()
        features = features or (
            FEATURES if fields.get("readings") is None else SUPPORTED_FEATURES
        )
        terms = (Term(**term.asDict()) for term in row.terms if term is not None)
        valid_terms = tuple(
            term for term in terms if term.feature in features and term.is_sound()
        )
        return cls(
            row.intercept,
            valid_terms,
            fields.get("readings"),
            fields.get("model_id", 0),
            fields.get("saved_at"),
        )

    @property
    def features(self) -> list[str]:
        """The model's feature column names, sorted."""
        return sorted({term.feature for term in self.terms})

    def with_weights(self, intercept: float, weights: Sequence[float]) -> LinearModel:
        """Return a copy with new coefficients and the same feature scaling."""
        terms = tuple(
            replace(term, weight=float(weight))
            for term, weight in zip(self.terms, weights, strict=True)
        )
        return replace(self, intercept=float(intercept), terms=terms)

    def prediction(self) -> Column:
        """Return the predicted power for rows with calendar features, independent of term order."""
        contributions = (
            term.weight * (col(term.feature) - term.mean) / term.std
            for term in sorted(self.terms)
            if term.std and term.weight
        )
        return sum(contributions, lit(self.intercept))


def build_term_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return one row per term plus one for the intercept, or no rows if ``model`` is None."""
    rows = []
    if model is not None:
        rows = [{"term": term.feature, **asdict(term)} for term in model.terms]
        rows.append({"term": INTERCEPT, "weight": model.intercept})
        rows = [row | {"readings": model.readings} for row in rows]
    schema = "term string, mean double, std double, weight double, readings bigint"
    return create_local_dataframe(spark, rows, schema)


def _sort_newest_first(saved_models: DataFrame) -> DataFrame:
    return saved_models.orderBy(desc("saved_at"), desc("model_id"))


def model_history(
    saved_models: DataFrame, batch_size: int = MODELS_PER_PASS
) -> Iterator[list[LinearModel]]:
    """Yield all saved models in batches, newest first. The last batch is partial or empty."""
    for offset in count(step=batch_size):
        rows = _sort_newest_first(saved_models).offset(offset).take(batch_size)
        yield [LinearModel.from_row(row) for row in rows]
        if len(rows) < batch_size:
            return


def save_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Save a model and its scaling parameters, overwriting any model at ``path``."""
    timestamped = replace(
        model, saved_at=model.saved_at or datetime.now(UTC).replace(tzinfo=None)
    )
    write_parquet(
        create_local_dataframe(spark, [asdict(timestamped)], MODEL_SCHEMA), path
    )
    mark_written(spark, path)


def load_model(spark: SparkSession, path: str) -> LinearModel | None:
    """Load the model that `save_model` wrote to ``path``, if any."""
    if not is_written(spark, path):
        return None
    (row,) = spark.read.schema(MODEL_SCHEMA).parquet(path).take(1)
    return LinearModel.from_row(row, SUPPORTED_FEATURES)
