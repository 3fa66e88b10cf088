"""Shared storage utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="loadlens-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss.

    Falls back to a temporary folder only in local mode.
    """
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_folder()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a reduced DataFrame to the shared folder so it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under a path or glob, or 0 if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder exists and is not empty."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def move_files(spark: SparkSession, source: str, target: str, prefix: str = "") -> None:
    """Move files from ``source`` to ``target`` (created if missing), prepending ``prefix`` to each name."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path)
    for entry in fs.listStatus(_get_fs_and_path(spark, source)[1]):
        file_path = entry.getPath()
        if not fs.rename(
            file_path, target_path.suffix(f"/{prefix}{file_path.getName()}")
        ):
            raise OSError(f"{file_path.toString()} could not be moved to {target}")


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a unique folder path under ``parent`` or the shared folder, and delete it on success.

    The folder is kept on error so that a later run can recover its contents.
    """
    folder = posixpath.join(
        parent or get_shared_folder(spark), f"scratch-{uuid.uuid4().hex}"
    )
    yield folder
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
