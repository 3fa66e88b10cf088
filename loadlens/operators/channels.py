"""Merge the feed, logger lines and uploaded files into a single time series per meter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from loadlens.columns import POWER
from loadlens.operators.cleaning import filter_valid_lines
from loadlens.operators.readings import usable
from loadlens.operators.uploads import to_raw_readings

# Channels in priority order, most trusted first.
CHANNELS = ("feed", "logger", "upload")

_KEY = ("meter_id", "date_time")


def merge_channels(feed: DataFrame, raw: DataFrame, files: DataFrame) -> DataFrame:
    """Return the highest-priority channel's first valid reading for each meter and timestamp.

    ``source_id`` is the selected reading's id within its ``channel``. ``channels`` counts the
    channels with a reading for that key, and ``spread_kw`` is the range of their power values. All
    channels are merged in a single aggregation.
    """
    deduplicated_uploads = (
        filter_valid_lines(to_raw_readings(files))
        .groupBy(*_KEY)
        .agg(
            F.min(struct("line_id.file_id", "line_id.line_number", POWER)).alias(
                "first"
            )
        )
    )
    sources = (
        usable(feed).select("meter_id", "read_at", "reading_id", POWER),
        filter_valid_lines(raw).select(*_KEY, "line_id", POWER),
        deduplicated_uploads.select(*_KEY, "first.file_id", f"first.{POWER}"),
    )
    ranked_sources = (
        df.toDF(*_KEY, "id", POWER).withColumn("rank", lit(i))
        for i, df in enumerate(sources)
    )
    agg_exprs = []
    for rank, channel in enumerate(CHANNELS):
        source_id = when(col("rank") == rank, col("id"))
        agg_exprs += [
            F.min(source_id).alias(f"{channel}_id"),
            min_by(POWER, source_id).alias(channel),
        ]
    return (
        reduce(DataFrame.unionByName, ranked_sources)
        .groupBy(*_KEY)
        .agg(*agg_exprs)
        .select(
            *_KEY,
            coalesce(
                *(when(isnotnull(channel), channel) for channel in CHANNELS)
            ).alias("channel"),
            coalesce(*(f"{channel}_id" for channel in CHANNELS)).alias("source_id"),
            coalesce(*CHANNELS).alias(POWER),
            sum(isnotnull(channel).cast("int") for channel in CHANNELS).alias(
                "channels"
            ),
            (greatest(*CHANNELS) - least(*CHANNELS)).alias("spread_kw"),
        )
    )
