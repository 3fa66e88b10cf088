"""Guards for doubles that may be null, NaN or infinite, and deterministic pseudorandom values."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftrightunsigned, when, xxhash64

from loadlens.functions import ColumnOrName, as_column

_MANTISSA_BITS = 53


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null.

    Uses a range predicate to allow Parquet predicate pushdown. Spark orders NaN above the range.
    """
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def deterministic_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning, task retries and the addition of
    other rows.
    """
    hashed = xxhash64(lit(seed), *keys)
    return shiftrightunsigned(hashed, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform exact integer division; ``/`` casts to double and loses precision on large values."""
    return call_function("div", as_column(dividend), as_column(divisor))
