"""Shared infrastructure for streaming jobs: sources, triggers, checkpoints and table merges."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadlens.errors import InputError
from loadlens.session import SHUFFLE_PARTITIONS, shuffle_partitions, with_settings
from loadlens.sources import folders
from loadlens.sources.merged import MergedTable, MergeRule
from loadlens.sources.outputs import OutputPaths
from loadlens.sources.tables import SCHEMAS, table_path

log = logging.getLogger(__name__)

# Called with a micro-batch and its batch ID. The same batch may be replayed after a restart.
BatchHandler = Callable[[DataFrame, int], object]

# Each state store partition commits files after every batch. A few thousand rows of state need only
# a few partitions, regardless of the partition count used for the session's other shuffles.
SMALL_STATE_PARTITIONS = 8

# By default the file source skips files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and rate limit settings for a stream.

    Attributes:
        max_bytes_per_batch: Approximate maximum input size per batch, or None for no limit.
        max_files_per_batch: Maximum number of files per batch. Overrides the byte limit.
        interval: Processing-time trigger interval for a long-running job, such as ``"1 hour"``. By
            default a job stops after processing all available input.
    """

    max_bytes_per_batch: int | None = 2 * 1024**4
    max_files_per_batch: int | None = None
    interval: str | None = None


# A merge rewrites whole partitions, so it is cheaper to process all new files in one batch.
SINGLE_BATCH_OPTIONS = StreamOptions(max_bytes_per_batch=None)


class StreamJob:
    """A single run of a streaming job, checkpointed inside its output directory.

    With ``small_state=True``, the job runs in a separate session with few shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        out_dir: str | None,
        options: StreamOptions,
        small_state: bool = False,
    ) -> None:
        self.spark = _session_for_small_state(spark) if small_state else spark
        self.outputs = OutputPaths.of(spark, name, out_dir)
        self._name = name
        self._options = options

    def own_path(self, name: str) -> str:
        """Return a path for internal state that the job needs in order to resume."""
        return self.outputs.path("progress", self._name, name)

    def read(self, data_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a file stream, using its declared schema."""
        path = table_path(data_dir, table_name)
        if folders.is_file(self.spark, path):
            # The file source accepts a directory or a glob pattern, but not a single file.
            path = posixpath.join(data_dir, "{" + posixpath.basename(path) + "}")
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self._options.max_files_per_batch:
            reader = reader.option(
                "maxFilesPerTrigger", self._options.max_files_per_batch
            )
        elif self._options.max_bytes_per_batch:
            reader = reader.option(
                "maxBytesPerTrigger", self._options.max_bytes_per_batch
            )
        return reader.parquet(path)

    def for_each_batch(self, stream_df: DataFrame, handler: BatchHandler) -> None:
        """Run a stateless stream in append mode, passing each batch to ``handler``."""
        _await_termination(self._start(stream_df, handler, "append"))

    def for_each_total(self, aggregated_df: DataFrame, handler: BatchHandler) -> None:
        """Run a small aggregation in complete mode, passing the full result to ``handler`` after each batch."""
        _await_termination(self._start(aggregated_df, handler, "complete"))

    def _start(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str
    ) -> StreamingQuery:
        # If the checkpoint is lost, batch IDs restart and collide with those already in the job's tables.
        checkpoint_path = self.own_path("checkpoint")
        marker_path = self.outputs.path(f"_{self._name}")
        if folders.exists(self.spark, marker_path) and not folders.exists(
            self.spark, checkpoint_path
        ):
            raise InputError(
                f"{checkpoint_path} is gone; restore it, or start over in a new folder"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == 0:
                folders.touch(self.spark, marker_path)
            handler(batch_df, batch_id)
            log.info("%s finished batch %d", self._name, batch_id)

        interval = self._options.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=checkpoint_path)


def _session_for_small_state(spark: SparkSession) -> SparkSession:
    return with_settings(
        spark,
        {SHUFFLE_PARTITIONS: min(shuffle_partitions(spark), SMALL_STATE_PARTITIONS)},
    )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_batch(
    table: MergedTable,
    batch_id: int,
    updates_df: DataFrame,
    merge_rule: MergeRule,
    min_partition: Column | None = None,
) -> None:
    """Apply a batch's updates with `MergedTable.merge`, caching them if the merge will reread them."""
    if table.has_batches():
        updates_df.persist()
    try:
        table.merge(str(batch_id), updates_df, merge_rule, min_partition)
    finally:
        updates_df.unpersist()
