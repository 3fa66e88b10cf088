"""Read and write meter logger files: delimited text with a header, read as string columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from loadlens.columns import HEADER_TO_COLUMN
from loadlens.session import with_small_tasks
from loadlens.sources.folders import total_bytes

FIELD_SEPARATOR = ";"

# Target input size per task: just under a million lines of plain or gzipped text.
TASK_BYTES = 80 * 1024**2
GZIPPED_TASK_BYTES = 20 * 1024**2

# This value never occurs in the data, so missing fields still read as null while "" stays an empty string.
_NULL_SENTINEL = "\0"


@dataclass(frozen=True)
class TextFormat:
    """File format settings for logger text.

    Attributes:
        separator: The field delimiter.
        header: Whether files start with a header. Without one, the default columns are assumed.
        multi_line: Whether quoted fields may contain line breaks. Multiline files are not
            splittable, so enable this only when the input consists of many files.
        gzipped: Whether files are compressed with gzip. Gzipped files are not splittable either.
    """

    separator: str = FIELD_SEPARATOR
    header: bool = True
    multi_line: bool = False
    gzipped: bool = False

    def options(self) -> dict[str, str | bool]:
        """Return CSV options that round-trip field values, including surrounding whitespace."""
        return {
            "sep": self.separator,
            "header": self.header,
            "multiLine": self.multi_line,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


def read_logger_text(
    spark: SparkSession,
    path: str,
    text_format: TextFormat = TextFormat(),
    meter_id: int = 0,
) -> DataFrame:
    """Read a logger file or directory as raw readings, using the library's column names.

    All files must have the same header; a mismatch fails the read instead of shifting columns.
    If the input has no ``meter_id`` column, every row gets the given ``meter_id``. If it has no
    ``line_id`` column, one is generated that orders rows by file path, then by position in the file,
    regardless of file sizes or input splits.

    Cleaning sorts every row, so the input is read in a session from `with_small_tasks`.
    """
    task_bytes = GZIPPED_TASK_BYTES if text_format.gzipped else TASK_BYTES
    session = with_small_tasks(spark, total_bytes(spark, path), task_bytes)
    reader = session.read.options(
        **text_format.options(), enforceSchema=False, nullValue=_NULL_SENTINEL
    )
    if not text_format.header:
        reader = reader.schema(
            ", ".join(f"{field} string" for field in HEADER_TO_COLUMN)
        )
    raw_df = reader.csv(path)
    line_position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
    )
    defaults = {"line_id": line_position, "meter_id": lit(meter_id).cast("bigint")}
    id_columns = {
        name: col(name).cast("bigint") if name in raw_df.columns else defaults[name]
        for name in defaults
    }
    return raw_df.withColumns(id_columns).withColumnsRenamed(HEADER_TO_COLUMN)


def write_logger_text(
    raw_df: DataFrame,
    path: str,
    text_format: TextFormat = TextFormat(),
    lines_per_file: int = 0,
) -> None:
    """Write raw readings as logger text, for example to export quarantined lines for repair.

    Each output file holds at most ``lines_per_file`` records; 0 means no limit.
    """
    column_to_header = {name: field for field, name in HEADER_TO_COLUMN.items()}
    compression_options = (
        {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
        if text_format.gzipped
        else {}
    )
    (
        raw_df.withColumnsRenamed(column_to_header)
        .write.mode("overwrite")
        .options(
            **text_format.options(),
            **compression_options,
            maxRecordsPerFile=lines_per_file,
        )
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
