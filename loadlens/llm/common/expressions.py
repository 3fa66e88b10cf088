"""Column expressions for operators that run without Python UDFs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    transform,
)

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Otherwise Spark may inline the column into an array function's lambda and recompute it per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of non-overlapping regex matches as a long."""
    return regexp_count(text, lit(pattern)).cast("long")


def count_characters(text: Column, character_class: str) -> Column:
    """Count code points matching a character class such as ``[0-9]``. Fastest when matches are rare."""
    return (
        length(text) - length(regexp_replace(text, f"{character_class}+", ""))
    ).cast("long")
