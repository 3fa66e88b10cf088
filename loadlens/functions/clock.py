"""Arithmetic on wall-clock timestamps (``timestamp_ntz``) that ignores the session time zone.

Meters report local time, including hours that daylight saving skips or repeats. ``date_trunc``,
``date_format`` and ``timestampdiff`` convert these values through the session time zone and shift
them, so the library uses these functions instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, lit, month, trunc, window, year

from loadlens.functions import ColumnOrName, as_column
from loadlens.functions.numbers import integer_divide

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def calendar_date(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def time_of_day(time: ColumnOrName) -> Column:
    """Return the interval since midnight."""
    return as_column(time) - calendar_date(time).cast("timestamp_ntz")


def minute_of_day(time: ColumnOrName) -> Column:
    """Return the number of whole minutes since midnight."""
    return integer_divide(time_of_day(time), expr("INTERVAL 1 MINUTE"))


def time_window(
    time: ColumnOrName, duration: timedelta, slide: timedelta | None = None
) -> Column:
    """Return the ``start`` and ``end`` of a timestamp's window. Rows with a null timestamp are dropped.

    Set ``slide`` for sliding windows, which emit each row once per window that contains it.
    """
    intervals = (
        f"{span.total_seconds():.0f} seconds" for span in (duration, slide or duration)
    )
    return window(time, *intervals)


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Rows with a null timestamp are dropped."""
    return time_window(time, timedelta(hours=1))["start"]


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(calendar_date(time), "month")


def month_number(time: ColumnOrName) -> Column:
    """Return the month as an integer such as 202304, for use as a partition value."""
    return year(time) * 100 + month(time)


def day_number(time: ColumnOrName) -> Column:
    """Return the date as an integer such as 20230415, for use as a partition value."""
    return month_number(time).cast("bigint") * 100 + dayofmonth(time)


def hour_number(time: ColumnOrName) -> Column:
    """Convert an hour-aligned timestamp to hours since the epoch, so consecutive hours differ by one."""
    return integer_divide(
        as_column(time) - timestamp_ntz_literal(_EPOCH), expr("INTERVAL 1 HOUR")
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock microseconds from ``start`` to ``end``."""
    return integer_divide(
        as_column(end) - as_column(start), expr("INTERVAL 1 MICROSECOND")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND
