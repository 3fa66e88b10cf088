"""Partition each meter's readings into time blocks small enough for a single task to sort."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    desc,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from loadlens.functions.clock import calendar_date, minute_of_day

# A (meter, day) key with at least this many rows is treated as skewed.
CROWDED_ROWS = 250_000

# Maximum number of skewed days to split. Any day beyond this limit holds under 0.01% of all rows.
_MOST_SPLIT_DAYS = 10_000

# The sampling fraction is chosen to yield about this many rows for a day at the skew threshold.
_PROBED_ROWS = 200


@dataclass(frozen=True)
class Blocks:
    """Partitioning scheme with one block per meter and day, or per minute on skewed days.

    The partitioning affects only how evenly the work is distributed, never the results.

    Attributes:
        split_days: Hashes of the (meter, day) keys that are split by minute.
    """

    split_days: tuple[int, ...] = ()

    @classmethod
    def fitting(cls, feed: DataFrame) -> Blocks:
        """Detect skewed days by sampling the feed, and return a scheme that splits them.

        The day after each skewed day is also split, because its 24-hour lookback overlaps that day.
        """
        fraction = min(_PROBED_ROWS / CROWDED_ROWS, 1.0)
        skewed_days = (
            feed.sample(fraction, seed=0)
            .groupBy("meter_id", calendar_date("read_at").alias("day"))
            .agg(count("*").alias("probed"))
            .filter(col("probed") >= fraction * CROWDED_ROWS)
            .orderBy(desc("probed"))
            .select(
                xxhash64("meter_id", "day"), xxhash64("meter_id", date_add("day", 1))
            )
            .take(_MOST_SPLIT_DAYS)
        )
        return cls(
            tuple(
                sorted(
                    {day_hash for hash_pair in skewed_days for day_hash in hash_pair}
                )
            )
        )

    @property
    def order(self) -> list[str]:
        """The columns that sort a meter's blocks chronologically."""
        return ["reading_day", "block_minute"] if self.split_days else ["reading_day"]

    @property
    def key(self) -> list[str]:
        """The columns that uniquely identify a block."""
        return ["meter_id", *self.order]

    def is_split(self) -> Column:
        """Return a predicate for rows whose meter and ``reading_day`` are split by minute."""
        return xxhash64("meter_id", "reading_day").isin(*self.split_days)

    def assign(self, rows: DataFrame, day: Column | None = None) -> DataFrame:
        """Add the `order` columns, using ``day`` if given and the date of ``read_at`` otherwise.

        The not-null filter drops no rows. Without it, Spark would infer the filter on only one side
        when rows are joined to their block summaries, preventing the two sides from reusing the
        same scan and deduplication.
        """
        df = rows.withColumn(
            "reading_day", calendar_date("read_at") if day is None else day
        )
        if self.split_days:
            minute = when(self.is_split(), minute_of_day("read_at"))
            df = df.withColumn("block_minute", coalesce(minute, lit(0)))
        return df.filter(isnotnull("meter_id") & isnotnull("reading_day"))


WHOLE_DAYS = Blocks()
