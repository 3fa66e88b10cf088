"""Peak hours, seasons and display labels. Labels are in English regardless of locale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, element_at, lit

from loadlens.functions import ColumnOrName, as_column

# Morning and evening peaks as inclusive (first hour, last hour) ranges.
PEAK_PERIODS = ((7, 10), (18, 22))

# Meteorological seasons and their months.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}

# Display labels for weekdays (1 = Sunday), months and the peak flag (0, 1).
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
PERIOD_NAMES = ("Off-Peak", "Peak")

WEEKEND_DAYS = (1, 7)
PEAK_HOURS = tuple(
    hour for first, last in PEAK_PERIODS for hour in range(first, last + 1)
)

# Label for the rolled-up dimension in a subtotal row.
ALL = "All"


def _lookup_label(labels: Sequence[str], position: ColumnOrName) -> Column:
    return element_at(lit(list(labels)), as_column(position))


def in_peak(hour: ColumnOrName) -> Column:
    """Return whether an hour of the day (0-23) falls in a peak period."""
    return as_column(hour).isin(*PEAK_HOURS)


def is_weekend(day_of_week: ColumnOrName) -> Column:
    """Return whether a weekday number (1 = Sunday) is Saturday or Sunday."""
    return as_column(day_of_week).isin(*WEEKEND_DAYS)


def season_name(month: ColumnOrName) -> Column:
    """Map a month number to Winter, Spring, Summer or Fall."""
    by_month = sorted(
        (number, name) for name, months in SEASONS.items() for number in months
    )
    return _lookup_label([name for _, name in by_month], month)


def season_sort_key(season: ColumnOrName) -> Column:
    """Return a sort key that puts seasons in calendar order, starting with Winter."""
    return array_position(lit(list(SEASONS)), as_column(season))


def day_name(day_of_week: ColumnOrName) -> Column:
    """Map a weekday number (1 = Sunday) to its three-letter abbreviation."""
    return _lookup_label(DAY_NAMES, day_of_week)


def month_name(month: ColumnOrName) -> Column:
    """Map a month number to its three-letter abbreviation."""
    return _lookup_label(MONTH_NAMES, month)


def period_name(is_peak_hour: ColumnOrName) -> Column:
    """Map the peak flag to Off-Peak (0) or Peak (1)."""
    return _lookup_label(PERIOD_NAMES, as_column(is_peak_hour) + 1)
