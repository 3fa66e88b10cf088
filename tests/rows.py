"""Builders for test rows and input tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadlens.columns import HEADER_TO_COLUMN
from loadlens.sources.tables import SCHEMAS, create_local_dataframe, table_path

HEADER = ";".join(HEADER_TO_COLUMN)

at = datetime.fromisoformat


def _to_datetime(value: str | datetime | None) -> datetime | None:
    return at(value) if isinstance(value, str) else value


def line(
    line_id: int, date: str | None, time: str | None, power: str | None, **overrides
) -> dict:
    """Build a ``raw_readings`` row."""
    return {
        "line_id": line_id,
        "meter_id": 1,
        "reading_date": date,
        "reading_time": time,
        "global_active_power": power,
        "received_at": at("2024-06-01"),
    } | overrides


def reading(
    reading_id: int, read_at: str | datetime | None, power: float | None, **overrides
) -> dict:
    """Build a ``meter_feed`` row."""
    return {
        "reading_id": reading_id,
        "meter_id": 1,
        "read_at": _to_datetime(read_at),
        "global_active_power": power,
        "received_at": _to_datetime(read_at) or at("2024-06-01"),
    } | overrides


def saved_model(
    model_id: int, saved_at: str, intercept: float, *terms: tuple | None
) -> dict:
    """Build a ``saved_models`` row. Each term is (feature, mean, std, weight)."""
    fields = ("feature", "mean", "std", "weight")
    return {
        "model_id": model_id,
        "saved_at": at(saved_at),
        "intercept": intercept,
        "terms": [term and dict(zip(fields, term, strict=True)) for term in terms],
    }


def make_input_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted columns are null."""
    return create_local_dataframe(spark, rows, SCHEMAS[table])


def add_file(data_dir: str | Path, table: str, rows: Sequence[dict]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, **rows: Sequence[dict]) -> str:
    """Write every input table, leaving unspecified tables empty."""
    for table in SCHEMAS:
        add_file(data_dir, table, rows.pop(table, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order as tuples, or as scalars for a single column."""
    collected = [
        tuple(row) for row in rows.select(*columns).orderBy(*columns).collect()
    ]
    return [value for (value,) in collected] if len(columns) == 1 else collected
