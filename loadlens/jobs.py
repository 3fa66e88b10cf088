"""Job discovery for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loadlens.plans import (
    dashboard,
    deployment,
    households,
    ingestion,
    maintenance,
    profiles,
    quality,
    scoring,
    training,
)
from loadlens.streaming import intake, monitoring, prediction

_MODULES = (
    ingestion,
    quality,
    maintenance,
    dashboard,
    profiles,
    households,
    training,
    deployment,
    scoring,
    intake,
    monitoring,
    prediction,
)


def _is_job(name: str, function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(name, function)
    }
