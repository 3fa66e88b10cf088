"""Partitioned Parquet tables with exactly-once merges of named batches."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from loadlens.errors import InputError
from loadlens.sources import folders
from loadlens.sources.partitioned import PartitionedTable
from loadlens.sources.sinks import is_written, mark_written, write_partitions

# Maximum number of batch rows whose keys are broadcast (a few tens of megabytes).
MAX_BROADCAST_KEYS = 500_000

# Spark ignores names that start with an underscore, so these folders are hidden from table reads.
_FIRST_MARKER = "_first"
_FINISHED = "_finished"
_STAGED = "_staged"
_REPLACED = "_replaced"


@dataclass(frozen=True)
class MergeRule:
    """Defines how a batch is merged into the stored rows.

    Attributes:
        keys: Join keys that match batch rows to the stored rows they affect.
            If empty, entire partitions are always combined, which is faster for small partitions.
        combine: Takes the matched stored rows (or a superset) and the batch; returns the merged rows.
        near: An additional join condition on ``stored.<column>`` and ``batch.<column>``.
    """

    keys: tuple[str, ...]
    combine: Callable[[DataFrame, DataFrame], DataFrame]
    near: Column | None = None

    def sift(self, stored_df: DataFrame, batch_df: DataFrame, how: str) -> DataFrame:
        """Filter stored rows with a ``semi`` or ``anti`` join, broadcasting the small batch to avoid a shuffle."""
        key_conditions = [
            col(f"stored.{key}") == col(f"batch.{key}") for key in self.keys
        ]
        join_condition = reduce(
            and_, key_conditions if self.near is None else [*key_conditions, self.near]
        )
        return stored_df.alias("stored").join(
            broadcast(batch_df).alias("batch"), join_condition, how
        )


def upsert_by(*keys: str) -> MergeRule:
    """Return an upsert rule in which batch rows replace stored rows with the same keys."""
    return MergeRule(
        keys,
        lambda stored_df, batch_df: stored_df.join(
            batch_df, list(keys), "anti"
        ).unionByName(batch_df),
    )


def reduce_with(
    reducer: Callable[[DataFrame], DataFrame], *keys: str, near: Column | None = None
) -> MergeRule:
    """Return a rule that unions stored and batch rows, then reduces each key's rows with ``reducer``."""
    return MergeRule(
        keys, lambda stored_df, batch_df: reducer(stored_df.unionByName(batch_df)), near
    )


class MergedTable(PartitionedTable):
    """A single-writer table that is updated one batch at a time.

    Only the partitions affected by a batch are listed and read. Those with no matching stored rows
    are appended to, and the rest are overwritten. Overwrites are not atomic, so the merged rows are
    staged first: after an interruption, the next merge republishes the staged rows instead of merging
    into partially overwritten partitions.
    """

    def has_batches(self) -> bool:
        """Return whether any batch has been merged."""
        return folders.has_entries(self.spark, self._inside(_FINISHED))

    def merge(
        self,
        batch_name: str,
        changes_df: DataFrame,
        rule: MergeRule,
        min_partition: Column | None = None,
    ) -> None:
        """Merge a batch, unless it has already been committed.

        Args:
            changes_df: The batch's rows. Read multiple times, except for the first batch.
            rule: Must not move rows between partitions, unless ``min_partition`` is given.
            min_partition: The earliest partition a change may affect, for changes that can merge
                rows across partitions. That partition and all later ones are searched.
        """
        self._resume()
        if self._is_finished(batch_name):
            return
        if not self.has_batches():
            self._start(batch_name, rule.combine(self.read([]), changes_df))
            return
        merged_df, replaced_partitions = self._new_content(
            changes_df, rule, min_partition
        )
        with folders.scratch_folder(self.spark, self._inside(_STAGED)) as staging_dir:
            for partition in replaced_partitions:
                folders.touch(
                    self.spark, posixpath.join(staging_dir, _REPLACED, str(partition))
                )
            write_partitions(
                merged_df,
                posixpath.join(staging_dir, batch_name),
                self.partition_name,
                keep_others=False,
            )
            mark_written(self.spark, posixpath.join(staging_dir, batch_name))
            self._publish(staging_dir, batch_name)

    def _start(self, batch_name: str, df: DataFrame) -> None:
        """Write the first batch without staging, since there is no existing data to lose."""
        if self.stored_partitions() and not folders.exists(
            self.spark, self._inside(_FIRST_MARKER, batch_name)
        ):
            raise InputError(
                f"{self._inside(_FINISHED)} is gone; restore it, or start over in a new folder"
            )
        folders.touch(self.spark, self._inside(_FIRST_MARKER, batch_name))
        self._write(self._placed(df))
        self._finish(batch_name)

    def _new_content(
        self, changes_df: DataFrame, rule: MergeRule, min_partition: Column | None
    ) -> tuple[DataFrame, set[int]]:
        """Return the rows to publish and the partitions they overwrite.

        For partitions with few changes (typically all but the latest), the batch keys are
        broadcast so that unmatched stored rows avoid the shuffle.
        """
        change_counts = dict(
            changes_df.groupBy(
                self.partition_value if min_partition is None else min_partition
            )
            .count()
            .collect()
        )
        existing_partitions = self.stored_partitions()
        broadcast_limit = MAX_BROADCAST_KEYS if rule.keys else 0
        if min_partition is None:
            broadcast_partitions = _select_smallest_partitions(
                {
                    partition: change_counts[partition]
                    for partition in existing_partitions.intersection(change_counts)
                },
                broadcast_limit,
            )
            full_merge_partitions = (
                existing_partitions.intersection(change_counts) - broadcast_partitions
            )
            broadcast_df = changes_df.filter(
                self.partition_value.isin(*broadcast_partitions)
            )
        else:
            candidate_partitions = {
                partition
                for partition in existing_partitions
                if change_counts and partition >= min(change_counts)
            }
            broadcast_partitions = (
                candidate_partitions
                if sum(change_counts.values()) <= broadcast_limit
                else set()
            )
            full_merge_partitions = candidate_partitions - broadcast_partitions
            broadcast_df = changes_df

        matched_df = self.read([])
        matched_partitions = set()
        if broadcast_partitions:
            matched_df = folders.checkpoint(
                rule.sift(self.read(broadcast_partitions), broadcast_df, "semi")
            )
            matched_partitions = self.partitions_of(matched_df)
        merged_df = self._placed(
            rule.combine(
                self.read(full_merge_partitions).unionByName(matched_df), changes_df
            )
        )
        if matched_partitions:
            merged_df = merged_df.unionByName(
                self._labelled(
                    rule.sift(self.read(matched_partitions), broadcast_df, "anti")
                )
            )
        return merged_df, full_merge_partitions | matched_partitions

    def _resume(self) -> None:
        """Publish any batch that a previous run fully staged but did not commit."""
        for attempt in folders.list_names(self.spark, self._inside(_STAGED)):
            staging_dir = self._inside(_STAGED, attempt)
            for batch_name in folders.list_names(self.spark, staging_dir):
                is_staged = is_written(
                    self.spark, posixpath.join(staging_dir, batch_name)
                )
                if is_staged and not self._is_finished(batch_name):
                    self._publish(staging_dir, batch_name)

    def _publish(self, staging_dir: str, batch_name: str) -> None:
        staged_table = self.at_path(posixpath.join(staging_dir, batch_name))
        staged_partitions = staged_table.stored_partitions()
        replaced_partitions = set(
            map(
                int,
                folders.list_names(self.spark, posixpath.join(staging_dir, _REPLACED)),
            )
        )
        if staged_partitions & replaced_partitions:
            self._write(self._labelled(staged_table.read(replaced_partitions)))
        for appended_partition in staged_partitions - replaced_partitions:
            folders.move_files(
                self.spark,
                staged_table._folder_of(appended_partition),
                self._folder_of(appended_partition),
            )
        for emptied_partition in replaced_partitions - staged_partitions:
            self._empty(emptied_partition)
        self._finish(batch_name)

    def _write(self, df: DataFrame) -> None:
        write_partitions(df, self.path, self.partition_name, keep_others=True)

    def _empty(self, partition: int) -> None:
        write_partitions(self.read([]), self._folder_of(partition), keep_others=False)

    def _is_finished(self, batch_name: str) -> bool:
        return folders.exists(self.spark, self._inside(_FINISHED, batch_name))

    def _finish(self, batch_name: str) -> None:
        folders.touch(self.spark, self._inside(_FINISHED, batch_name))


def _select_smallest_partitions(
    row_counts: Mapping[int, int], max_rows: int
) -> set[int]:
    """Return the smallest partitions whose combined row count does not exceed ``max_rows``."""
    sorted_partitions = sorted(row_counts, key=row_counts.get)
    running_totals = accumulate(
        row_counts[partition] for partition in sorted_partitions
    )
    return {
        partition
        for partition, total in zip(sorted_partitions, running_totals, strict=True)
        if total <= max_rows
    }
