"""Helpers for collecting task metrics from the Spark event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class RowMetrics(NamedTuple):
    """Input, shuffle write and output row counts, summed across tasks."""

    read: int
    shuffled: int
    written: int


def measure_row_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> RowMetrics:
    """Run ``action`` and return its row metrics. Any DataFrame it returns is not materialized."""
    with tempfile.TemporaryDirectory() as log_dir:
        task_metrics = _run_with_event_log(spark, Path(log_dir), action)
    return RowMetrics(
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        sum(task["Output Metrics"]["Records Written"] for task in task_metrics),
    )


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, job: Callable[[], DataFrame]
) -> list[dict]:
    """Materialize a job's result and return per-task metrics, writing the event log to ``log_dir``."""
    return _run_with_event_log(
        spark, log_dir, lambda: job().write.format("noop").mode("overwrite").save()
    )


def _run_with_event_log(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as event_log:
        return [
            event["Task Metrics"]
            for event in map(json.loads, event_log)
            if "Task Metrics" in event
        ]
