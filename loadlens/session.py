"""SparkSession creation for the CLI, and helpers for reading and overriding session settings."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MERGED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"

# `with_small_tasks` coalesces shuffle partitions up to this size (under a million narrow rows).
SMALL_SHUFFLE_BYTES = 16 * 1024**2

# Each scan task writes one shuffle block per partition, so more tasks would make the blocks too small.
MOST_SMALL_TASKS = 4000

# Adaptive query execution (AQE) sizes shuffles, so no partition count is set here. The codegen cache
# is enlarged because jobs that run in batches reuse more generated classes than it holds by default.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_UNIT_PREFIXES = ("", "k", "m", "g", "t", "p")


def build_session(
    app_name: str = "loadlens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    log_level: str = "WARN",
) -> SparkSession:
    """Get or create a SparkSession. Settings not specified here come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


def with_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Return a new session with the config of ``spark`` plus overrides, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for key, value in {**inherited, **settings}.items():
        new_session.conf.set(key, value)
    return new_session


def with_small_tasks(
    spark: SparkSession, input_bytes: int, task_bytes: int
) -> SparkSession:
    """Return a session that scales task count with input size, for full-input aggregations or sorts.

    Spark sizes tasks by compressed bytes, but a reading is about 20 times larger in a hash table
    or sort buffer. Each scan task reads ``task_bytes`` of input and each shuffle partition covers half
    that, up to `MOST_SMALL_TASKS` tasks. Existing settings that produce smaller tasks take precedence.
    """
    if input_bytes <= task_bytes:
        return spark
    configured_partitions = int(spark.conf.get(_INITIAL_PARTITIONS, None) or 0)
    required_partitions = min(2 * input_bytes // task_bytes + 1, MOST_SMALL_TASKS)
    num_partitions = max(
        required_partitions, configured_partitions, shuffle_partitions(spark)
    )
    split_bytes = max(task_bytes, input_bytes // MOST_SMALL_TASKS)
    settings = {
        SHUFFLE_PARTITIONS: num_partitions,
        _INITIAL_PARTITIONS: num_partitions,
        _MERGED_BYTES: min(SMALL_SHUFFLE_BYTES, size_setting(spark, _MERGED_BYTES)),
        _SPLIT_BYTES: min(split_bytes, size_setting(spark, _SPLIT_BYTES)),
    }
    return with_settings(spark, settings)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def size_setting(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as ``128MB`` into bytes."""
    amount, prefix = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(amount) * 1024 ** _UNIT_PREFIXES.index(prefix)
