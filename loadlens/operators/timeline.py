"""Operators over each meter's readings in time order, without a window over a whole meter.

One meter may hold a third of all rows, so no task may have to sort one. Rows are ordered within
`Blocks` instead. What must cross from one block to the next travels in one or two summary rows per
block, and only those, whose number the calendar bounds, meet in a window by meter.

All operators expect one row per ``meter_id`` and ``read_at``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from loadlens.columns import POWER
from loadlens.functions.clock import calendar_date, time_of_day
from loadlens.functions.statistics import power_totals, merge_power_totals
from loadlens.operators.blocks import WHOLE_DAYS, Blocks

_KEEP_COUNT_PREDICATE = "_count > 0"


def _count_rows_and_nulls(columns: Sequence[str]) -> Column:
    """A block's rows plus the nulls in some columns: a summary that needs them. `_COUNTED` keeps it.

    Rows and their summaries share one scan and deduplication only if both need the same columns.
    """
    return F.sum(sum((isnull(name).cast("int") for name in columns), lit(1))).alias(
        "_count"
    )


def with_neighbours(
    rows: DataFrame,
    blocks: Blocks = WHOLE_DAYS,
    columns: Sequence[str] = (),
    eligible: Column | None = None,
    per_meter: DataFrame | None = None,
    also_used: Sequence[str] = (),
) -> DataFrame:
    """Add the same meter's nearest earlier and later row, however far away.

    Their times become ``before_at`` and ``after_at``, and their ``columns`` become
    ``before_<column>`` and ``after_<column>``. The row's own day is added as ``reading_day``.

    Args:
        eligible: Which rows may serve as neighbours; all by default. In those, ``columns`` must
            not be null.
        per_meter: A table with one row per meter, whose columns are added too (null if it lacks
            the meter). It is joined to the block summaries, where no meter is hot.
        also_used: The further columns of ``rows`` that the caller reads from the result.
    """
    offered = {"at": col("read_at")} | {name: col(name) for name in columns}
    if eligible is not None:
        offered = {name: when(eligible, value) for name, value in offered.items()}
    placed = blocks.assign(rows).withColumns(
        {f"_own_{name}": offered[name] for name in offered}
    )

    def nearest(direction: str, column: str, order: WindowSpec) -> Column:
        return expr(f"{direction}({column}) IGNORE NULLS").over(order)

    # Each block learns the last offer before it and the first one after it.
    across = Window.partitionBy("meter_id").orderBy(*blocks.order)
    surroundings = (
        placed.groupBy(*blocks.key)
        .agg(
            F.min("_own_at").alias("_first_at"),
            F.max("_own_at").alias("_last_at"),
            *(min_by(name, "_own_at").alias(f"_first_{name}") for name in columns),
            *(max_by(name, "_own_at").alias(f"_last_{name}") for name in columns),
            _count_rows_and_nulls(also_used),
        )
        .filter(_KEEP_COUNT_PREDICATE)
        .select(
            *blocks.key,
            *(
                nearest("lag", f"_last_{name}", across).alias(f"before_{name}")
                for name in offered
            ),
            *(
                nearest("lead", f"_first_{name}", across).alias(f"after_{name}")
                for name in offered
            ),
        )
    )
    if per_meter is not None:
        surroundings = surroundings.join(per_meter, "meter_id", "left")

    # A row falls back on those only if its own block has no neighbour for it.
    within = Window.partitionBy(*blocks.key).orderBy("read_at")
    neighbours = {
        f"{side}_{name}": coalesce(
            nearest(direction, f"_own_{name}", within), f"{side}_{name}"
        )
        for side, direction in (("before", "lag"), ("after", "lead"))
        for name in offered
    }
    return (
        placed.join(surroundings, blocks.key, "left")
        .withColumns(neighbours)
        .drop(*(f"_own_{name}" for name in offered))
    )


def reading_span_aggregates() -> list[Column]:
    """Aggregates that describe a stretch of readings as a span."""
    ends = [F.min("read_at").alias("start_at"), F.max("read_at").alias("end_at")]
    return ends + power_totals(POWER)


def _merged_span_aggregates() -> list[Column]:
    ends = [F.min("start_at").alias("start_at"), F.max("end_at").alias("end_at")]
    return ends + merge_power_totals()


def _with_run_id(rows: DataFrame, continues: Column, order: WindowSpec) -> DataFrame:
    """Add ``_run``, a number that goes up at each row that does not continue the one before."""
    marked = rows.withColumn("_opens", when(continues, 0).otherwise(1))
    return marked.withColumn("_run", F.sum("_opens").over(order))


def find_runs(
    readings: DataFrame,
    state: Column,
    max_gap: timedelta,
    keep: Column,
    blocks: Blocks = WHOLE_DAYS,
    per_meter: DataFrame | None = None,
) -> DataFrame:
    """Spans of consecutive readings with an equal ``state``, each within ``max_gap`` of the last.

    Args:
        state: An expression over a reading, and over the columns of ``per_meter``.
        keep: Which runs to return, by their ``state`` and the columns of `span_of_readings`.
        per_meter: A table with one row per meter. Meters that it lacks are left out.
    """

    def continues(start: str, end: str, order: WindowSpec) -> Column:
        is_close = col(start) - lag(end).over(order) <= lit(max_gap)
        return is_close & (col("state") == lag("state").over(order))

    placed = blocks.assign(readings)
    if per_meter is not None:
        in_use = (
            placed.groupBy(*blocks.key)
            .agg(_count_rows_and_nulls([POWER]))
            .filter(_KEEP_COUNT_PREDICATE)
            .drop("_count")
        )
        placed = placed.join(in_use.join(per_meter, "meter_id"), blocks.key)

    within = Window.partitionBy(*blocks.key).orderBy("read_at")
    pieces = (
        placed.withColumn("state", state)
        .withColumn("_ends_block", lead("read_at").over(within).isNull())
        .transform(_with_run_id, continues("read_at", "read_at", within), within)
        .groupBy(*blocks.key, "_run", "state")
        .agg(*reading_span_aggregates(), bool_or("_ends_block").alias("_ends_block"))
        .withColumn("_starts_block", col("_run") == 1)
    )

    # Only a block's first and last piece can be part of a longer run. They share the null lane;
    # the pieces between them are complete, and stay apart in the lane of their block.
    at_edge = col("_starts_block") | col("_ends_block")
    in_lane = Window.partitionBy("meter_id", "_lane").orderBy("start_at")
    crosses_border = col("_starts_block") & continues("start_at", "end_at", in_lane)
    return (
        pieces.filter(at_edge | keep)
        .withColumn("_lane", when(~at_edge, struct(*blocks.order)))
        .transform(_with_run_id, crosses_border, in_lane)
        .groupBy("meter_id", "_lane", "_run", "state")
        .agg(*_merged_span_aggregates())
        .filter(keep)
        .drop("_lane", "_run")
    )


def merge_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Join each meter's spans that overlap or lie within ``max_gap`` of each other.

    This does order a whole meter, so it is for spans whose number the calendar bounds, such as
    one per stretch of ``max_gap``.
    """
    in_meter = Window.partitionBy("meter_id").orderBy("start_at")
    reach = F.max("end_at").over(in_meter.rowsBetween(Window.unboundedPreceding, -1))
    return (
        _with_run_id(spans, col("start_at") - reach <= lit(max_gap), in_meter)
        .groupBy("meter_id", "_run")
        .agg(*_merged_span_aggregates())
        .drop("_run")
    )


def with_trailing_day_mean(
    readings: DataFrame, blocks: Blocks = WHOLE_DAYS
) -> DataFrame:
    """Each reading with the count and mean power of its meter's 24 hours up to it.

    Those hours are the start of its own day and the rest of the day before. Each reading is lent
    to the next day, and two running sums, one forwards and one backwards, cover the two parts.
    That takes linear time, where a sliding frame would add up every window anew, and it subtracts
    nothing, so a surge cannot spoil the precision of later windows.
    """
    twice = readings.select(
        "meter_id", "read_at", POWER, explode(lit([0, 1])).alias("_lent")
    )
    copies = blocks.assign(twice, date_add(calendar_date("read_at"), "_lent"))
    # Shuffling here, rather than at the windows, leaves their helper columns out of the shuffle.
    copies = copies.repartition(*blocks.key).withColumn(
        "_clock", time_of_day("read_at")
    )
    count = 1 + _trailing_day_sum(lit(1), blocks.key, "_clock")
    total = col(POWER) + _trailing_day_sum(col(POWER), blocks.key, "_clock")
    if blocks.split_days:
        copies = copies.join(
            _compute_split_day_offsets(copies, blocks), blocks.key, "left"
        )
        count += coalesce("_outside_readings", lit(0))
        total += coalesce("_outside_power", lit(0))
    mean = (col("_total") / col("window_readings")).alias("window_avg_power")
    return (
        copies.withColumns({"window_readings": count, "_total": total})
        .filter(col("_lent") == 0)
        .select("meter_id", "read_at", POWER, "window_readings", mean)
    )


def _trailing_day_sum(value: Column, group: Sequence[str], clock: str) -> Column:
    """The sum over a group's own rows of an earlier ``clock`` and its lent rows of a later one."""
    is_lent = col("_lent") == 1
    so_far = Window.partitionBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    today = F.sum(when(~is_lent, value)).over(so_far.orderBy(clock))
    yesterday = F.sum(when(is_lent, value)).over(so_far.orderBy(desc(clock), "_lent"))
    return coalesce(today, lit(0)) + coalesce(yesterday, lit(0))


def _compute_split_day_offsets(copies: DataFrame, blocks: Blocks) -> DataFrame:
    """For each minute of a split day, what the other minutes add to its readings' windows."""
    *day, minute = blocks.key
    outside = {
        "_outside_readings": _trailing_day_sum(col("readings"), day, minute),
        "_outside_power": _trailing_day_sum(col("total_power"), day, minute),
    }
    return (
        copies.filter(blocks.is_split())
        .groupBy(*blocks.key, "_lent")
        .agg(*power_totals(POWER))
        .withColumns(outside)
        .filter(col("_lent") == 0)
        .select(*blocks.key, *outside)
    )
