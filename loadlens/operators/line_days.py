"""Partitioning of raw lines by meter and day.

Lines from one meter-day share most of their bytes, but compress well only when adjacent. If they are
partitioned by timestamp, the shuffle and storage size per line grows with the number of partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, xxhash64

from loadlens.session import MOST_SMALL_TASKS, shuffle_partitions

DAY_KEY = ("meter_id", "reading_date")

# A meter-day with at least this many lines is skewed, for instance when the meter's clock is stuck.
CROWDED_LINES = 10_000

# Sorting and writing this many lines takes about 200 MB.
TASK_LINES = 300_000

# At most this many days are treated as skewed. Any day beyond the cap holds under 0.01% of all lines.
_MOST_CROWDED_DAYS = 10_000


@dataclass(frozen=True)
class LineDayPartitioning:
    """A split of raw lines into skewed and non-skewed days, keyed by meter and date string.

    Duplicates of a line always fall on the same side of the split.

    Attributes:
        lines: The total line count of the non-skewed days.
        crowded: Key hashes of the skewed meter-days, which have too many lines for one task.
    """

    lines: int
    crowded: tuple[int, ...]

    @classmethod
    def counted(cls, raw: DataFrame) -> LineDayPartitioning:
        """Detect skewed days by counting lines per meter-day, in one scan of two columns."""
        observation = Observation()
        skewed_counts = dict(
            raw.groupBy(xxhash64(*DAY_KEY))
            .agg(count("*").alias("lines"))
            .observe(observation, F.sum("lines").alias("lines"))
            .filter(col("lines") >= CROWDED_LINES)
            .orderBy(desc("lines"))
            .take(_MOST_CROWDED_DAYS)
        )
        return cls(
            (observation.get.get("lines") or 0) - sum(skewed_counts.values()),
            tuple(sorted(skewed_counts)),
        )

    def is_crowded(self) -> Column:
        """Return whether a line belongs to a skewed day. The result is never null."""
        return xxhash64(*DAY_KEY).isin(*self.crowded)

    def gathered(self, raw: DataFrame) -> DataFrame:
        """Return the lines of non-skewed days, repartitioned by meter and day.

        The partition count is raised if the session's shuffle partitions would exceed `TASK_LINES` lines each.
        """
        non_skewed = raw.filter(~self.is_crowded())
        num_partitions = min(math.ceil(self.lines / TASK_LINES), MOST_SMALL_TASKS)
        if num_partitions > shuffle_partitions(raw.sparkSession):
            return non_skewed.repartition(num_partitions, *DAY_KEY)
        return non_skewed.repartition(*DAY_KEY)
