"""Fail-fast input validation and DataFrame inspection helpers."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, pmod, struct, xxhash64

from loadlens.columns import HEADER_TO_COLUMN, REQUIRED_HEADER
from loadlens.errors import InputError
from loadlens.operators.filters import deduplicate_by_key
from loadlens.sources.folders import checkpoint

log = logging.getLogger(__name__)

# Number of hash buckets that rows are counted in. Each bucket supplies one example row.
_EXAMPLE_GROUPS = 1000


def validate_raw(raw: DataFrame) -> DataFrame:
    """Return ``raw`` unchanged, or raise `InputError` if it is empty or lacks required columns."""
    if raw.isEmpty():
        raise InputError("The input is empty")
    missing = [
        f"{field} ({HEADER_TO_COLUMN[field]})"
        for field in REQUIRED_HEADER
        if HEADER_TO_COLUMN[field] not in raw.columns
    ]
    if missing:
        raise InputError(f"The input lacks required columns: {', '.join(missing)}")
    return raw


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the number of ``rows`` and ``columns`` in ``df``."""
    return df.agg(F.count("*").alias("rows"), lit(len(df.columns)).alias("columns"))


def count_nulls(
    df: DataFrame, key: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each column's ``total_rows`` and ``null_rows``, and example rows, in a single pass.

    ``key`` must be a unique column. The examples are sorted by it.
    """
    counts = [F.count(name).alias(f"_filled_{name}") for name in (key, *columns)]
    bucketed = df.select(
        key, *columns, pmod(xxhash64(key), _EXAMPLE_GROUPS).alias("_group")
    )
    bucket_stats = checkpoint(deduplicate_by_key(bucketed, ["_group"], key, *counts))
    non_null_counts = {
        name: coalesce(F.sum(f"_filled_{name}"), lit(0)) for name in (key, *columns)
    }
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            non_null_counts[key].alias("total_rows"),
            (non_null_counts[key] - non_null_counts[name]).alias("null_rows"),
        )
        for name in columns
    ]
    report = bucket_stats.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )
    return report, bucket_stats.orderBy(key).select(*columns)


def format_preview(df: DataFrame, count: int = 10) -> str:
    """Format the first ``count`` rows as a text table for logging."""
    return pd.DataFrame(df.take(count), columns=df.columns).to_string(
        index=False, max_colwidth=40
    )


def log_preview(title: str, df: DataFrame, count: int) -> None:
    """Log the column count and `format_preview` output. No data is read unless INFO is enabled."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s, in %d columns:\n%s", title, len(df.columns), format_preview(df, count)
        )
