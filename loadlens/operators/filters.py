"""Generic filtering and deduplication, optimised for wide rows and expensive columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, min_by, struct, when

from loadlens.functions import ColumnOrName, column_named


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive columns, such as parsed strings, without predicate pushdown.

    Spark pushes a plain ``where`` below the projection, which recomputes such a column for each
    reference. Exploding a one-element array or null selects the same rows and is not pushed down.
    """
    return df.withColumn("_passed", explode(when(condition, lit([True])))).drop(
        "_passed"
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], rank: ColumnOrName, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``rank`` for each key, plus any extra aggregates.

    Partial aggregation reduces any number of duplicates to one row per key and task before the
    shuffle. Rows of equal rank must be identical. A row with a null rank is never selected; if a
    key has only such rows, its non-key columns are null.
    """
    value_dtypes = {name: dtype for name, dtype in df.dtypes if name not in keys}
    grouped = df.groupBy(*keys)
    if "string" in value_dtypes.values():
        # String columns force a sort aggregate, which is fastest with the row packed in one struct.
        first_row = min_by(struct(*map(column_named, value_dtypes)), rank).alias(
            "_first"
        )
        return (
            grouped.agg(first_row, *extra_aggs).select("*", "_first.*").drop("_first")
        )
    # Aggregating per column allows a hash aggregate and lets Spark prune unused columns.
    return grouped.agg(
        *(min_by(column_named(name), rank).alias(name) for name in value_dtypes),
        *extra_aggs,
    )
