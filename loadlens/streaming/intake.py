"""Streaming jobs that ingest raw lines and uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.columns import POWER
from loadlens.concurrency import run_concurrently
from loadlens.operators import cleaning, uploads
from loadlens.operators.cleaning import LINE_KEY, TIMED_LINE_KEY
from loadlens.operators.features import CALENDAR_COLUMNS, with_calendar
from loadlens.operators.filters import deduplicate_by_key
from loadlens.sources.appended import BATCH_COLUMN
from loadlens.sources.merged import MergedTable, reduce_with
from loadlens.sources.sinks import write_parquet
from loadlens.sources.tables import session_for_tables
from loadlens.streaming.runner import StreamJob, StreamOptions, merge_batch


def stream_clean_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append valid raw lines to the processed table, deduplicated by meter, date and time.

    This keeps ``processed``, the dashboard's source table, up to date between batch runs. Among lines
    with the same meter, date string and time string, the existing row is kept; within a batch, the
    row with the lowest ID is kept. The table stores all columns; the result has those the models need.
    The stream's session is sized by `session_for_tables` for the input available at startup.
    """
    job = StreamJob(
        session_for_tables(spark, data_dir, "raw_readings"),
        "stream_clean_readings",
        out_dir,
        options,
    )
    valid_df = cleaning.filter_valid_lines(job.read(data_dir, "raw_readings"))
    schema = with_calendar(valid_df, "date_time").schema
    table = job.outputs.processed_table(spark, schema)
    table.require_same_types()

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = deduplicate_by_key(batch_df, TIMED_LINE_KEY, "line_id")
        existing_df = table.earlier_on_days_of(batch_id, batch_df)
        new_df = deduplicated_df.join(existing_df, list(TIMED_LINE_KEY), "left_anti")
        table.append_in_place(batch_id, with_calendar(new_df, "date_time"))

    job.for_each_batch(valid_df, append_new_lines)
    return table.read().select(
        *LINE_KEY, "line_id", POWER, "date_time", *CALENDAR_COLUMNS
    )


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Ingest valid uploads, quarantine invalid ones, and maintain a per-meter ledger.

    Accepted lines are written to ``uploaded_lines``. Rejected files are written in full to
    ``refused_files`` with the reason. Returns ``intake_ledger``, which shows whose uploads keep
    failing: accepted and rejected file counts, stored line count, and latest receipt time.
    """
    job = StreamJob(spark, "stream_file_intake", out_dir, options)
    files_df = job.read(data_dir, "reading_files")
    schema = uploads.intake_ledger(files_df).schema
    ledger_table = MergedTable.by_meter(
        spark, job.outputs.path("intake_ledger"), schema
    )

    def ingest_files(batch_df: DataFrame, batch_id: int) -> None:
        def write_batch(df: DataFrame, table_name: str) -> None:
            write_parquet(
                df, job.outputs.path(table_name, f"{BATCH_COLUMN}={batch_id}")
            )

        ledger_updates_df = uploads.intake_ledger(batch_df)
        run_concurrently(
            spark,
            lambda: write_batch(
                uploads.extract_accepted_lines(batch_df), "uploaded_lines"
            ),
            lambda: write_batch(uploads.refused_files(batch_df), "refused_files"),
            lambda: merge_batch(
                ledger_table,
                batch_id,
                ledger_updates_df,
                reduce_with(uploads.summed_ledger),
            ),
        )

    job.for_each_batch(files_df, ingest_files)
    return ledger_table.read()
