"""Calendar features of a reading's time. Stateless, so they apply to streams as well."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth, dayofweek, hour, month, year

from loadlens.functions import calendar

CALENDAR_COLUMNS = (
    "hour",
    "day_of_week",
    "month",
    "year",
    "day_of_month",
    "is_peak_hour",
    "season",
)
LABEL_COLUMNS = ("day_name", "month_name", "period")


def with_calendar(rows: DataFrame, time: str = "read_at") -> DataFrame:
    """Add `CALENDAR_COLUMNS`; ``day_of_week`` is 1 on Sunday. Unused ones are never computed."""
    return rows.withColumns(
        {
            "hour": hour(time),
            "day_of_week": dayofweek(time),
            "month": month(time),
            "year": year(time),
            "day_of_month": dayofmonth(time),
            "is_peak_hour": calendar.in_peak(hour(time)).cast("int"),
            "season": calendar.season_name(month(time)),
        }
    )


def with_labels(rows: DataFrame) -> DataFrame:
    """Add `LABEL_COLUMNS`, the display names of the weekday, the month and the peak flag."""
    return rows.withColumns(
        {
            "day_name": calendar.day_name("day_of_week"),
            "month_name": calendar.month_name("month"),
            "period": calendar.period_name("is_peak_hour"),
        }
    )
