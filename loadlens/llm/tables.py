"""Read corpus tables from ``<data_dir>/<name>.parquet``, either a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.sources.folders import is_file
from loadlens.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files.

    A single file may contain only one row group, which would be processed by one task, so it is
    repartitioned to the default parallelism. A directory is read without repartitioning.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if is_file(spark, path):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
