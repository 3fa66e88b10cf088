"""Model registry in an output directory, shared by training, scoring and the dashboard."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from loadlens.models.linear import (
    MODEL_SCHEMA,
    LinearModel,
    load_model,
    model_history,
    save_model,
)
from loadlens.models.scoring import METRICS_SCHEMA
from loadlens.sources import folders
from loadlens.sources.outputs import OutputPaths
from loadlens.sources.sinks import is_written, read_json, write_json
from loadlens.sources.tables import (
    SCHEMAS,
    read_table,
    create_local_dataframe,
    table_path,
)

_STORED_METRICS = f"model_id bigint, {METRICS_SCHEMA}"
# An empty marker file named <id>@<origin> reserves each id before a model is saved under it.
_ID_CLAIMS_DIR = "_ids"


@dataclass(frozen=True)
class ModelStore:
    """Registry of models in an output directory and in ``data_dir``'s optional ``saved_models``.

    In the output directory, ``model`` holds the active model, ``model_history/<id>`` holds every
    model ever activated, and ``model_metrics/<id>`` holds each model's latest metrics. Only one job
    at a time may add models.
    """

    spark: SparkSession
    outputs: OutputPaths
    data_dir: str | None = None

    @classmethod
    def of(
        cls, spark: SparkSession, job: str, data_dir: str, out_dir: str | None
    ) -> ModelStore:
        """Create the store for a job. Without an ``out_dir`` it contains only ``saved_models``."""
        return cls(spark, OutputPaths.of(spark, job, out_dir), data_dir)

    def newest(self) -> LinearModel | None:
        """Return the most recently saved model for scoring, breaking ties by highest id."""
        # If a job stopped while overwriting ``model``, the new model is already in the history.
        active = load_model(self.spark, self.outputs.model)
        if active is None and (committed_ids := self._kept_ids()):
            active = load_model(self.spark, self._in_history(max(committed_ids)))
        candidates = filter(None, (active, self._given[0]))
        return max(
            candidates, key=lambda model: (model.saved_at, model.model_id), default=None
        )

    def history(self) -> Iterator[list[LinearModel]]:
        """Return all models, newest first, batched by `model_history`."""
        models_df = self._saved_models()
        if committed_ids := self._kept_ids():
            history_df = self.spark.read.schema(MODEL_SCHEMA).parquet(
                *map(self._in_history, committed_ids)
            )
            models_df = history_df.unionByName(
                models_df.filter(~col("model_id").isin(committed_ids)),
                allowMissingColumns=True,
            )
        return model_history(models_df)

    def add(self, model: LinearModel, origin: str | None = None) -> LinearModel:
        """Register and activate a model under the next id, and return the reloaded copy.

        Args:
            origin: Idempotency key identifying the source batch, so that a replay gets the same id.
        """
        model_id = self._claim(origin or uuid.uuid4().hex)
        stored = load_model(self.spark, self._in_history(model_id))
        if stored is None:
            now = datetime.now(UTC).replace(tzinfo=None)
            latest = self.newest()
            stored = replace(
                model,
                model_id=model_id,
                saved_at=max(now, latest.saved_at if latest else now),
            )
        return self._put_into_use(stored)

    def keep(self, model: LinearModel) -> LinearModel:
        """Keep the `newest` model active, copying it unchanged if it came from ``saved_models``."""
        return (
            model
            if model == load_model(self.spark, self.outputs.model)
            else self._put_into_use(model)
        )

    def record_metrics(
        self, model_id: int, metrics: Mapping[str, float | None]
    ) -> None:
        """Save a model's RMSE, R-squared and MAE, overwriting its previous metrics."""
        metrics_df = create_local_dataframe(
            self.spark, [{**metrics, "model_id": model_id}], _STORED_METRICS
        )
        write_json(metrics_df, self._metrics_path(model_id))

    def metrics_of(self, model: LinearModel | None) -> DataFrame:
        """Return one row with the given model's id and metrics, or no rows if none were recorded."""
        if model is None or not is_written(
            self.spark, self._metrics_path(model.model_id)
        ):
            return create_local_dataframe(self.spark, [], _STORED_METRICS)
        return read_json(
            self.spark, self._metrics_path(model.model_id), _STORED_METRICS
        )

    def _put_into_use(self, model: LinearModel) -> LinearModel:
        if not is_written(self.spark, self._in_history(model.model_id)):
            save_model(self.spark, model, self._in_history(model.model_id))
        save_model(self.spark, model, self.outputs.model)
        if (reloaded := load_model(self.spark, self.outputs.model)) is None:
            raise OSError(
                f"The model just saved to {self.outputs.model} cannot be read back"
            )
        return reloaded

    def _claim(self, origin: str) -> int:
        markers = folders.list_names(self.spark, self._in_history(_ID_CLAIMS_DIR))
        claims = {
            owner: int(model_id)
            for model_id, owner in (marker.split("@") for marker in markers)
        }
        if origin not in claims:
            used_ids = [*claims.values(), *self._listed_ids(), self._given[1]]
            claims[origin] = max((i for i in used_ids if i is not None), default=0) + 1
            folders.touch(
                self.spark,
                posixpath.join(
                    self._in_history(_ID_CLAIMS_DIR), f"{claims[origin]}@{origin}"
                ),
            )
        return claims[origin]

    @cached_property
    def _given(self) -> tuple[LinearModel | None, int | None]:
        """The latest model and the highest model id in the ``saved_models`` table."""
        if self.data_dir is None:
            return None, None
        latest = max_by(struct("*"), struct("saved_at", "model_id"))
        row, max_id = self._saved_models().agg(latest, F.max("model_id")).first()
        return row and LinearModel.from_row(row), max_id

    def _saved_models(self) -> DataFrame:
        if self.data_dir and folders.exists(
            self.spark, table_path(self.data_dir, "saved_models")
        ):
            return read_table(self.spark, self.data_dir, "saved_models")
        return create_local_dataframe(self.spark, [], SCHEMAS["saved_models"])

    def _listed_ids(self) -> list[int]:
        names = folders.list_names(self.spark, self.outputs.path("model_history"))
        return [int(name) for name in names if name != _ID_CLAIMS_DIR]

    def _kept_ids(self) -> list[int]:
        return [
            i for i in self._listed_ids() if is_written(self.spark, self._in_history(i))
        ]

    def _in_history(self, name: int | str) -> str:
        return self.outputs.path("model_history", str(name))

    def _metrics_path(self, model_id: int) -> str:
        return self.outputs.path("model_metrics", str(model_id))
