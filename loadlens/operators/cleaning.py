"""Validation and deduplication of raw logger lines, with audit counts of rejected lines.

Lines go through four stages in order. The first stage that fails is the rejection reason:

1. ``missing_power``: the power field is null, empty or the missing marker;
2. ``duplicate``: a remaining line with a lower id has the same meter, date string and time string;
3. ``bad_power``: the power is not a finite number;
4. ``bad_time``: the date and time do not form a valid timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from loadlens.columns import MEASURES, POWER
from loadlens.functions import column_named
from loadlens.functions.clock import month_start
from loadlens.functions.parsing import is_missing, parse_date_time, parse_number
from loadlens.operators.features import with_calendar
from loadlens.operators.filters import deduplicate_by_key, filter_without_pushdown
from loadlens.operators.joins import join_lookup, with_bloom_filter_flag
from loadlens.operators.line_days import LineDayPartitioning
from loadlens.sources.folders import checkpoint

LINE_KEY = ("meter_id", "reading_date", "reading_time")

# The same key prefixed with the parsed timestamp. Spark compares the first sort column before
# the others, so sorting is much faster when that column has high cardinality.
TIMED_LINE_KEY = ("date_time", *LINE_KEY)

AUDIT_COUNTS = (
    "raw_rows",
    "missing_power",
    "duplicates",
    "bad_power",
    "bad_time",
    "clean_rows",
)


def with_numbers(raw: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Parse string columns as numbers; unparseable values become null."""
    return raw.withColumns({name: parse_number(name) for name in columns})


def with_date_time(raw: DataFrame) -> DataFrame:
    """Add ``date_time``, the line's wall-clock timestamp; null if the date or time is invalid."""
    return raw.withColumn("date_time", parse_date_time("reading_date", "reading_time"))


def _is_valid_line() -> Column:
    return isnotnull(POWER) & isnotnull("date_time")


def filter_valid_lines(raw: DataFrame) -> DataFrame:
    """Parse the measures and keep lines with a valid power and ``date_time``, including duplicates."""
    return filter_without_pushdown(with_date_time(with_numbers(raw)), _is_valid_line())


def with_rejection_reason(
    raw: DataFrame, is_duplicate: Column | None = None
) -> DataFrame:
    """Add ``_power``, ``date_time`` and the rejection ``reason``, which is null for accepted lines."""
    reason = (
        when(is_missing(POWER), "missing_power")
        .when(lit(False) if is_duplicate is None else is_duplicate, "duplicate")
        .when(isnull("_power"), "bad_power")
        .when(isnull("date_time"), "bad_time")
    )
    return (
        with_date_time(raw)
        .withColumn("_power", parse_number(POWER))
        .withColumn("reason", reason)
    )


def invalid_lines(raw: DataFrame, is_duplicate: Column | None = None) -> DataFrame:
    """Return the raw lines that `filter_valid_lines` drops, and any flagged duplicates, with a ``reason``."""
    return filter_without_pushdown(
        with_rejection_reason(raw, is_duplicate), isnotnull("reason")
    ).drop("_power", "date_time")


def _deduplicate_lines(
    raw: DataFrame, numbers: Sequence[str], key: Sequence[str] = TIMED_LINE_KEY
) -> DataFrame:
    """Return the line that passes stages 1 and 2 for each key, with each stage's input count."""
    ranked = raw.withColumn("line_id", when(~is_missing(POWER), col("line_id")))
    counts = (count("*").alias("_lines"), count("line_id").alias("_with_power"))
    parsed = with_date_time(with_numbers(ranked, numbers))
    return deduplicate_by_key(parsed, key, "line_id", *counts)


def _deduplicate_lines_by_day(
    raw: DataFrame, numbers: Sequence[str], days: LineDayPartitioning
) -> DataFrame:
    """Run `_deduplicate_lines`, keeping each non-skewed meter-day contiguous in one partition.

    Skewed days are partitioned by the full key instead, and partially deduplicated before the shuffle.
    """
    key = (*LINE_KEY, "date_time")
    non_skewed = _deduplicate_lines(days.gathered(raw), numbers, key)
    if not days.crowded:
        return non_skewed
    return non_skewed.union(
        _deduplicate_lines(raw.filter(days.is_crowded()), numbers, key)
    )


def _late_stage_counts() -> list[Column]:
    """Return the audit aggregates for stages 3 and 4 over the output of `_deduplicate_lines`."""
    return [
        count_if((col("_with_power") > 0) & isnull(POWER)).alias("bad_power"),
        count_if(isnotnull(POWER) & isnull("date_time")).alias("bad_time"),
        count_if(_is_valid_line()).alias("clean_rows"),
    ]


def clean(
    raw: DataFrame,
    audit: Observation | None = None,
    numbers: Sequence[str] = MEASURES,
    days: LineDayPartitioning | None = None,
) -> DataFrame:
    """Return the lines that pass all stages, with ``date_time``, using one scan and one shuffle.

    Args:
        audit: Receives `AUDIT_COUNTS` from the first action on the result. They are observed after
            the shuffle, so tasks that rerun to restore shuffle files are not double-counted.
        numbers: Columns to parse as numbers; must include the power. Others pass through unchanged.
        days: If given, lines are partitioned by meter and day, which greatly reduces the shuffle size
            for full-width lines. The result is the same. Any skewed days need a separate scan.
    """
    lines = (
        _deduplicate_lines(raw, numbers)
        if days is None
        else _deduplicate_lines_by_day(raw, numbers, days)
    )
    if audit is not None:
        lines = lines.observe(
            audit,
            F.sum("_lines").alias("raw_rows"),
            F.sum(col("_lines") - col("_with_power")).alias("missing_power"),
            F.sum(greatest(col("_with_power") - 1, lit(0))).alias("duplicates"),
            *_late_stage_counts(),
        )
    valid_lines = filter_without_pushdown(lines, _is_valid_line())
    return valid_lines.select(*map(column_named, raw.columns), "date_time")


def processed(
    raw: DataFrame,
    audit: Observation | None = None,
    days: LineDayPartitioning | None = None,
) -> DataFrame:
    """Clean the lines and add calendar features, producing the input table for profiles and models."""
    return with_calendar(clean(raw, audit, days=days), "date_time")


def clean_numeric_columns(raw: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """Run `clean` on the given numeric columns, pruning other non-key columns before the shuffle."""
    return clean(raw.select("line_id", *LINE_KEY, *numbers), numbers=numbers)


def audit_by_month(raw: DataFrame) -> DataFrame:
    """Compute `AUDIT_COUNTS` per month received. Duplicates are detected across all months."""
    month = month_start("received_at").alias("received_month")
    lines = raw.select("line_id", *LINE_KEY, POWER, month)
    raw_counts = lines.groupBy("received_month").agg(
        count("*").alias("raw_rows"), count_if(is_missing(POWER)).alias("missing_power")
    )
    deduplicated_counts = (
        _deduplicate_lines(lines, [POWER])
        .groupBy("received_month")
        .agg(*_late_stage_counts())
    )
    non_duplicate_count = sum(
        map(col, ("missing_power", "bad_power", "bad_time", "clean_rows"))
    )
    return (
        raw_counts.join(deduplicated_counts, "received_month", "left")
        .fillna(0)
        .withColumn("duplicates", col("raw_rows") - non_duplicate_count)
        .select("received_month", *AUDIT_COUNTS)
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the raw lines that `clean` rejects, with ``duplicate_of`` and ``reason``.

    Only invalid lines and possible duplicates are joined to the duplicate keys, so most lines
    are never shuffled at full width.
    """
    # Wrapping the key in a struct makes the join null-safe for dates and times.
    join_key = struct(*LINE_KEY).alias("_key")
    has_power = ~is_missing(POWER)
    duplicate_keys = checkpoint(
        raw.groupBy(*LINE_KEY)
        .agg(
            F.min(when(has_power, col("line_id"))).alias("_kept"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .select(join_key, "_kept", "copies")
    )
    duplicate_of = when(has_power & (col("line_id") > col("_kept")), col("_kept"))
    flagged = with_rejection_reason(
        with_bloom_filter_flag(
            raw.select("*", join_key), duplicate_keys, "_key", "_may_repeat"
        )
    )
    candidates = filter_without_pushdown(
        flagged, col("_may_repeat") | isnotnull("reason")
    )
    raw_candidates = candidates.select(*map(column_named, raw.columns), "_key")
    return (
        join_lookup(
            raw_candidates,
            duplicate_keys.drop("copies"),
            "_key",
            hot_keys=duplicate_keys,
        )
        .withColumn("duplicate_of", duplicate_of)
        .drop("_key", "_kept")
        .transform(invalid_lines, isnotnull("duplicate_of"))
    )
