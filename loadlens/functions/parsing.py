"""Strict parsers for logger text fields. Malformed input returns null instead of raising.

Spark's casts accept values a logger never writes, such as '1d', '0x1p3', 'NaN' and ' 7:5:0', so
each field's format is validated before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    isnull,
    lit,
    reverse,
    split,
    substring,
    trim,
    when,
)

from loadlens.functions import ColumnOrName, as_column
from loadlens.functions.numbers import finite_or_null

# The logger's missing-value marker and its d/M/yyyy and HH:mm:ss formats. The patterns end
# in \z because $ would also match before a trailing newline.
MISSING_MARKER = "?"
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
TIME_PATTERN = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def is_missing(text: ColumnOrName) -> Column:
    """Return whether a field is null, empty or the missing-value marker after trimming spaces."""
    return isnull(text) | trim(text).isin("", MISSING_MARKER)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, allowing a sign, decimal point, exponent and surrounding spaces.

    Spark's cast also accepts leading or trailing control characters, type suffixes and hexadecimal
    notation. Rejecting these with direct checks is much cheaper than using a regex.
    """
    trimmed = trim(text)
    has_valid_start = trimmed >= "+"
    has_valid_end = substring(trimmed, -1, 1).between(".", "9")
    is_hexadecimal = trimmed.contains("x") | trimmed.contains("X")
    decimal = when(has_valid_start & has_valid_end & ~is_hexadecimal, trimmed)
    return finite_or_null(decimal.try_cast("double"))


def is_valid_time(text: ColumnOrName) -> Column:
    """Return whether the untrimmed text matches HH:mm:ss, from 00:00:00 to 23:59:59."""
    return as_column(text).rlike(TIME_PATTERN)


def _reorder_date_parts(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(text.rlike(DATE_PATTERN), array_join(reverse(split(text, "/")), "-"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse d/M/yyyy text without trimming. Invalid calendar dates return null."""
    return _reorder_date_parts(text).try_cast("date")


def parse_date_time(date_text: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Parse date and time fields into a ``timestamp_ntz``, with no time zone conversion."""
    text = concat(_reorder_date_parts(date_text), lit(" "), time_text)
    return when(is_valid_time(time_text), text).try_cast("timestamp_ntz")
