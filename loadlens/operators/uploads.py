"""Parsing and validation of uploaded logger files, one per row, each with its own header.

A leading byte-order mark and blank lines are ignored, lines end with LF or CRLF, and fields are
not quoted. Parsing is stateless and needs no shuffle, so it works in batch and streaming queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    isnotnull,
    lit,
    nullif,
    posexplode_outer,
    size,
    split,
    struct,
    substr,
    trim,
    when,
)

from loadlens.columns import HEADER_TO_COLUMN, REQUIRED_HEADER
from loadlens.operators.filters import filter_without_pushdown
from loadlens.sources.text import FIELD_SEPARATOR

ACCEPTED = "ok"
CHECK_COLUMNS = (
    "status",
    "header_columns",
    "data_lines",
    "ragged_lines",
    "missing_columns",
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _parse_files(files: DataFrame) -> DataFrame:
    """Add each file's ``_lines`` (header first), its ``_header`` fields and `CHECK_COLUMNS`."""
    content = coalesce("content", lit(""))
    has_bom = content.startswith(_BYTE_ORDER_MARK)
    text = when(has_bom, substr(content, lit(2))).otherwise(content)
    lines = F.filter(split(text, r"\r?\n"), lambda line: trim(line) != "")
    header = coalesce(split(get("_lines", 0), FIELD_SEPARATOR), array())
    ragged_lines = F.filter(
        "_lines", lambda line: size(split(line, FIELD_SEPARATOR)) != size("_header")
    )
    missing_columns = array_except(lit(list(REQUIRED_HEADER)), "_header")
    status = (
        when(size("_lines") < 2, "empty")
        .when(size(missing_columns) > 0, "missing_columns")
        .otherwise(ACCEPTED)
    )
    return (
        files.withColumn("_lines", lines)
        .withColumn("_header", header)
        .withColumns(
            {
                "status": status,
                "header_columns": size("_header"),
                "data_lines": greatest(size("_lines") - 1, lit(0)).cast("bigint"),
                "ragged_lines": size(ragged_lines).cast("bigint"),
                "missing_columns": array_join(missing_columns, ","),
            }
        )
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add `CHECK_COLUMNS`. ``status`` is ``empty``, ``missing_columns`` or `ACCEPTED`."""
    return _parse_files(files).drop("_lines", "_header")


def refused_files(files: DataFrame) -> DataFrame:
    """Return the rejected files in full, with the validation results in `CHECK_COLUMNS`."""
    return filter_without_pushdown(validate_files(files), col("status") != ACCEPTED)


def extract_accepted_lines(files: DataFrame) -> DataFrame:
    """Return one row per data line of each accepted file. Fields are untrimmed, null if empty."""
    return _explode_numbered_lines(files).drop("received_at", "line_number")


def to_raw_readings(files: DataFrame) -> DataFrame:
    """Return the lines of `extract_accepted_lines` with a ``line_id``, ready for cleaning.

    ``line_id`` sorts in arrival order. It is a struct of the file's ``received_at``, its
    ``file_id``, and the 1-based ``line_number`` among the file's data lines.
    """
    line_id = struct("received_at", "file_id", "line_number").alias("line_id")
    return _explode_numbered_lines(files).select(
        line_id, "meter_id", *HEADER_TO_COLUMN.values()
    )


def _explode_numbered_lines(files: DataFrame) -> DataFrame:
    metadata_columns = ("file_id", "meter_id", "received_at")
    data_lines = when(col("status") == ACCEPTED, F.slice("_lines", 2, size("_lines")))
    field_indexes = [
        (array_position("_header", field) - 1).cast("int").alias(name)
        for field, name in HEADER_TO_COLUMN.items()
    ]
    values = [
        nullif(get("fields", name), lit("")).alias(name)
        for name in HEADER_TO_COLUMN.values()
    ]
    # Use an outer explode: for a plain one, Spark infers a filter that splits each file again.
    return (
        _parse_files(files)
        .select(*metadata_columns, data_lines.alias("lines"), *field_indexes)
        .select("*", posexplode_outer("lines").alias("index", "line"))
        .filter(isnotnull("line"))
        .withColumn("fields", split("line", FIELD_SEPARATOR))
        .select(*metadata_columns, (col("index") + 1).alias("line_number"), *values)
    )


def intake_ledger(files: DataFrame) -> DataFrame:
    """Count accepted files, rejected files and ingested lines per meter, with the last arrival."""
    is_accepted = col("status") == ACCEPTED
    return (
        validate_files(files)
        .groupBy("meter_id")
        .agg(
            count_if(is_accepted).alias("accepted_files"),
            count_if(~is_accepted).alias("refused_files"),
            F.sum(when(is_accepted, col("data_lines")).otherwise(0)).alias(
                "stored_lines"
            ),
            F.max("received_at").alias("last_received_at"),
        )
    )


def summed_ledger(entries: DataFrame) -> DataFrame:
    """Merge the `intake_ledger` entries of disjoint sets of files."""
    counts = ("accepted_files", "refused_files", "stored_lines")
    return entries.groupBy("meter_id").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.max("last_received_at").alias("last_received_at"),
    )
