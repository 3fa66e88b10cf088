"""Ingestion jobs for uploaded logger files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from loadlens.columns import MEASURES
from loadlens.concurrency import run_concurrently
from loadlens.operators import uploads
from loadlens.operators.features import CALENDAR_COLUMNS
from loadlens.operators.validation import get_table_shape
from loadlens.plans.batch import store_processed
from loadlens.sources.outputs import OutputPaths
from loadlens.sources.sinks import write_json, write_parquet
from loadlens.sources.tables import read_table

log = logging.getLogger(__name__)


def validate_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's size and whether it is empty or missing required columns.

    Senders can use the report to fix their uploads. Each file gets a ``status`` (``ok``, ``empty``
    or ``missing_columns``), its header column and data line counts, the number of lines whose field
    count differs from the header's, and its missing required columns.
    """
    files_df = read_table(spark, data_dir, "reading_files")
    return uploads.validate_files(files_df).select("file_id", *uploads.CHECK_COLUMNS)


def ingest_reading_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the lines of all valid uploads into one table as text, and report the rejected files.

    Column order varies by logger, so each file is parsed using its own header. Raw values and
    duplicate lines are preserved. Returns ``ingested_lines``. Its row and column counts are written
    to ``ingestion_report``, and rejected files with their missing columns to ``refusal_report``.
    """
    outputs = OutputPaths.of(spark, "ingest_reading_files", out_dir)
    files_df = read_table(spark, data_dir, "reading_files")
    rejected_df = uploads.refused_files(files_df).drop("content")
    lines_df, rejected_count = run_concurrently(
        spark,
        lambda: write_parquet(
            uploads.extract_accepted_lines(files_df), outputs.path("ingested_lines")
        ),
        lambda: write_json(rejected_df, outputs.path("refusal_report")).count(),
    )
    shape = write_json(
        get_table_shape(lines_df), outputs.path("ingestion_report")
    ).first()
    log.info(
        "Stored %d rows in %d columns; refused %d files",
        shape.rows,
        shape.columns,
        rejected_count,
    )
    return lines_df


def process_reading_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the lines of all valid uploads and write them to the processed table.

    Uses the same cleaning as the batch pipeline, so the dashboard can be published from the output
    directory. Lines are deduplicated by meter, date and time, keeping the earliest arrival, so
    re-uploading a file adds no rows. Returns the typed readings with their calendar features, source
    file id and data line number.
    """
    outputs = OutputPaths.of(spark, "process_reading_files", out_dir)
    raw_df = uploads.to_raw_readings(read_table(spark, data_dir, "reading_files"))
    processed_df, _ = store_processed(raw_df, outputs)
    source_columns = ("line_id.file_id", "line_id.line_number", "meter_id")
    return processed_df.select(
        *source_columns, *MEASURES, "date_time", *CALENDAR_COLUMNS
    )
