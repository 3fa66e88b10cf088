"""Column expressions that use only built-in Spark functions and run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoted because header fields may contain dots."""
    return col("`" + name.replace("`", "``") + "`")
