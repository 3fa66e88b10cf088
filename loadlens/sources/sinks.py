"""Result file I/O. Each writer overwrites previous output and writes from the executors."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadlens.concurrency import run_concurrently
from loadlens.sources.folders import exists, touch

# Hadoop's _SUCCESS marker can be disabled, so the library writes its own.
_WRITE_MARKER = "_written"


def write_partitions(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    keep_others: bool,
    page_rows: int | None = None,
    codec: str | None = None,
) -> None:
    """Overwrite a Parquet table, or only the partitions present in ``rows`` if ``keep_others`` is set."""
    overwrite_mode = "dynamic" if keep_others else "static"
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    if page_rows:
        writer = writer.option("parquet.page.row.count.limit", page_rows)
    writer.partitionBy(*partition_by).parquet(path, compression=codec)


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table and read it back, truncating the lineage for downstream steps."""
    write_partitions(rows, path, *partition_by, keep_others=False)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.to(rows.schema.toNullable())


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a folder of CSV files, each with a header."""
    rows.write.mode("overwrite").csv(path, header=True)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read `write_csv` output with an explicit schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").csv(path, header=True)


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON Lines, including null fields, and read them back."""
    rows.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    mark_written(rows.sparkSession, path)
    return read_json(rows.sparkSession, path, rows.schema)


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write small reports concurrently with `write_json`, each to ``<folder>/<name>``."""
    write_tasks = [
        partial(write_json, df, posixpath.join(folder, name))
        for name, df in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, *write_tasks), strict=True))


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON results with an explicit schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def mark_written(spark: SparkSession, path: str) -> None:
    """Create a completion marker in the folder. The next overwrite removes it before writing."""
    touch(spark, posixpath.join(path, _WRITE_MARKER))


def is_written(spark: SparkSession, path: str) -> bool:
    """Return whether the latest write to the folder was marked complete by `mark_written`."""
    return exists(spark, posixpath.join(path, _WRITE_MARKER))
