"""Tests for the default output directories of jobs."""

from types import SimpleNamespace

import pytest

from loadlens.concurrency import run_concurrently
from loadlens.sources import folders
from loadlens.sources.outputs import OutputPaths


def session(master: str, shared_dir: str | None = None) -> SimpleNamespace:
    conf = {folders.SHARED_FOLDER_SETTING: shared_dir}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_each_run_gets_unique_path_under_shared_dir():
    first, second = (
        OutputPaths.of(session("yarn", "hdfs:///shared"), "job", None) for _ in range(2)
    )
    assert first.root.startswith("hdfs:///shared/job-") and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(session(master))


def test_local_mode_falls_back_to_temp_dir():
    assert folders.get_shared_folder(session("local[2]")) == folders.get_shared_folder(
        session("local")
    )


def test_run_concurrently_propagates_action_failure(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
