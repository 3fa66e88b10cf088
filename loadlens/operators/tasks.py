"""Helpers that limit the overhead of stages with many tasks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

from loadlens.functions import ColumnOrName
from loadlens.session import shuffle_partitions, size_setting

# Maximum number of file splits per task: 4 GB at Spark's default split size.
SPLITS_PER_TASK = 32

_MAX_PARTITIONS = 2**31 - 1


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to the larger of the shuffle partition count and the core count, without a shuffle.

    Intended for sketch aggregations over few groups. Every task sends its partial sketch to the
    group's single reducer, and a large scan has hundreds of thousands of tasks. More partitions are
    kept if a task would read more than `SPLITS_PER_TASK` splits by Spark's size estimate, so scan
    parallelism scales with the input.
    """
    spark = df.sparkSession
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_splits = size_bytes // size_setting(spark, "spark.sql.files.maxPartitionBytes")
    min_partitions = min(num_splits // SPLITS_PER_TASK, _MAX_PARTITIONS)
    return df.coalesce(
        max(
            min_partitions,
            shuffle_partitions(spark),
            spark.sparkContext.defaultParallelism,
        )
    )


def take_ordered(df: DataFrame, count: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order_by``, which must have no ties.

    With a plain limit, every task would send ``count`` rows to a single reducer. Taking the top
    rows per group of partitions first caps the fan-in at the square root of the number of tasks.
    """
    num_groups = math.isqrt(shuffle_partitions(df.sparkSession))
    rank_in_group = row_number().over(Window.partitionBy("_heat").orderBy(*order_by))
    return (
        df.withColumn("_heat", spark_partition_id() % num_groups)
        .withColumn("_place", rank_in_group)
        .filter(col("_place") <= count)
        .drop("_heat", "_place")
        .orderBy(*order_by)
        .limit(count)
    )
