"""Output folder layout, which lets jobs that share a folder locate each other's results."""

from __future__ import annotations

import logging
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from loadlens.sources.appended import AppendedTable
from loadlens.sources.folders import get_shared_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputPaths:
    """Output paths under ``root``."""

    root: str

    @classmethod
    def of(cls, spark: SparkSession, job_name: str, out_dir: str | None) -> OutputPaths:
        """Return paths under ``out_dir``, defaulting to a unique per-run path in the shared folder."""
        root = out_dir or posixpath.join(
            get_shared_folder(spark), f"{job_name}-{uuid.uuid4().hex}"
        )
        log.info("%s writes to %s", job_name, root)
        return cls(root)

    def path(self, *parts: str) -> str:
        """Return the path of a job-specific output."""
        return posixpath.join(self.root, *parts)

    def within(self, folder: str) -> OutputPaths:
        """Return the same layout in a subfolder, for a model that must not overwrite the default one."""
        return OutputPaths(self.path(folder))

    @property
    def processed(self) -> str:
        """Parquet path for cleaned readings with calendar features, partitioned by year and batch."""
        return self.path("processed")

    def processed_table(self, spark: SparkSession, schema: StructType) -> AppendedTable:
        """Return the `processed` table, which batch runs overwrite and the cleaning stream appends to."""
        return AppendedTable.by_time(spark, self.processed, schema, "date_time", "year")

    @property
    def model(self) -> str:
        """Parquet path for the active linear model and its scaling parameters."""
        return self.path("model")

    @property
    def metrics(self) -> str:
        """JSON path for holdout error metrics from the latest run that had a holdout set."""
        return self.path("metrics")

    @property
    def predictions(self) -> str:
        """CSV path for actual and predicted power."""
        return self.path("predictions")
