"""Deterministic splits and samples that do not depend on row order or partitioning."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    row_number,
)

from loadlens.columns import POWER
from loadlens.errors import InputError
from loadlens.functions.clock import calendar_date
from loadlens.functions.numbers import deterministic_uniform
from loadlens.operators.readings import READING_KEY, once_per_id, usable
from loadlens.operators.tasks import take_ordered
from loadlens.sources.folders import checkpoint

SEED = 42

# Number of points shown in the scatter and distribution charts.
SCATTER_POINTS = 1000
DISTRIBUTION_POINTS = 5000

_MASK_BITS = 64
_OVERSAMPLING_FACTOR = 2
_WIDENING_FACTOR = 8


@dataclass(frozen=True)
class Holdout:
    """A deterministic train/test split of the readings."""

    test_share: float = 0.2
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 <= self.test_share < 1:
            raise InputError(
                f"test_share must be at least 0 and below 1, not {self.test_share}"
            )

    def is_test(self, keys: Sequence[str] = READING_KEY) -> Column:
        """Flag test rows. Rows with equal keys get the same split, so duplicates cannot leak."""
        return deterministic_uniform(self.seed, *keys) < self.test_share


def get_earliest_readings(feed: DataFrame, count: int = SCATTER_POINTS) -> DataFrame:
    """Return the first ``count`` distinct readings, ordered by timestamp and then by id.

    Only the days that can contain them are deduplicated. The number of distinct ids modulo 64 is
    a lower bound on a day's reading count, and can be computed with a single bitmask.
    """
    id_bit = pmod("reading_id", _MASK_BITS).cast("int")
    id_mask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), id_bit))
    cutoff_day = (
        usable(feed)
        .groupBy(calendar_date("read_at").alias("day"))
        .agg(bit_count(id_mask).alias("at_least"))
        .withColumn(
            "before", F.sum("at_least").over(Window.orderBy("day")) - col("at_least")
        )
        .filter(col("before") < count)
        .agg(F.max("day"))
    )
    candidates = once_per_id(
        feed.filter(calendar_date("read_at") <= cutoff_day.scalar())
    )
    return take_ordered(candidates, count, "read_at", "reading_id")


def sample_uniformly(
    df: DataFrame,
    key: str,
    count: int,
    seed: int = SEED,
    sift: Callable[[DataFrame], DataFrame] = lambda df: df,
    total: int | None = None,
) -> DataFrame:
    """Sample exactly ``count`` rows (all, if fewer) by the lowest pseudorandom score of ``key``.

    Only rows that score below a threshold are considered. The threshold is raised in the rare
    case that too few of them remain.

    Args:
        sift: Filters out unusable rows and deduplicates by key, if the input requires it.
        total: Approximate row count, if known. Avoids counting the input.
    """
    score = deterministic_uniform(seed, key)
    threshold = (
        _OVERSAMPLING_FACTOR * count / max(df.count() if total is None else total, 1)
    )
    while True:
        candidates = checkpoint(sift(df.filter(score < threshold)))
        if threshold >= 1 or candidates.count() >= count:
            return candidates.orderBy(score, key).limit(count)
        threshold *= _WIDENING_FACTOR


def sample_readings(
    feed: DataFrame, count: int = DISTRIBUTION_POINTS, seed: int = SEED
) -> DataFrame:
    """Sample distinct readings with `sample_uniformly` and add their ``position`` in id order."""
    projected = feed.select("reading_id", "read_at", POWER)
    sampled = sample_uniformly(projected, "reading_id", count, seed, sift=once_per_id)
    return sampled.withColumn(
        "position", row_number().over(Window.orderBy("reading_id"))
    )
