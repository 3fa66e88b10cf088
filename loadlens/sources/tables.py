"""Input tables, each stored at ``<data_dir>/<name>.parquet`` as a single file or a folder of files."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadlens.session import with_small_tasks
from loadlens.sources.folders import total_bytes

# Approximate Parquet size of one million readings.
TASK_BYTES = 8 * 1024**2

SCHEMAS = {
    "raw_readings": """
        line_id bigint, meter_id bigint, reading_date string, reading_time string,
        global_active_power string, global_reactive_power string, voltage string,
        global_intensity string, sub_metering_1 string, sub_metering_2 string,
        sub_metering_3 string, remark string, received_at timestamp_ntz""",
    "reading_files": """
        file_id bigint, meter_id bigint, file_name string, content string,
        received_at timestamp_ntz""",
    "meter_feed": """
        reading_id bigint, meter_id bigint, read_at timestamp_ntz, global_active_power double,
        global_reactive_power double, voltage double, global_intensity double,
        received_at timestamp_ntz""",
    "reading_corrections": """
        correction_id bigint, meter_id bigint, read_at timestamp_ntz, change_kind string,
        global_active_power double, reason string, issued_at timestamp_ntz""",
    "issued_forecasts": """
        forecast_id bigint, forecaster string, meter_id bigint, target_at timestamp_ntz,
        forecast_kw double, issued_at timestamp_ntz""",
    "meters": """
        meter_id bigint, district string, dwelling string, interval_seconds int,
        contract_kw double""",
    "saved_models": """
        model_id bigint, saved_at timestamp_ntz, intercept double,
        terms array<struct<feature: string, mean: double, std: double, weight: double>>""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return posixpath.join(data_dir, f"{name}.parquet")


def session_for_tables(spark: SparkSession, data_dir: str, *names: str) -> SparkSession:
    """Return a session tuned by `with_small_tasks` for aggregating or sorting all rows of these tables."""
    input_bytes = sum(total_bytes(spark, table_path(data_dir, name)) for name in names)
    return with_small_tasks(spark, input_bytes, TASK_BYTES)


def read_table(
    spark: SparkSession, data_dir: str, name: str, small_tasks: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, avoiding schema inference.

    With ``small_tasks``, downstream transformations run in a session from `session_for_tables`.
    """
    session = session_for_tables(spark, data_dir, name) if small_tasks else spark
    return session.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str, small_tasks: bool = False
) -> DataFrame:
    """Like `read_table`, but infer the schema, for jobs that validate or pass through source columns."""
    session = session_for_tables(spark, data_dir, name) if small_tasks else spark
    return session.read.parquet(table_path(data_dir, name))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a model's terms.

    Converting through Arrow produces a relation of known size that can be read without Python workers.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
