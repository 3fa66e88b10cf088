"""Check that every job with reference SQL matches the result of that query in DuckDB."""

import pytest

from loadlens.errors import EmptyTrainingSetError
from loadlens.jobs import discover_jobs
from loadlens.plans.training import standardize_features
from tests.compare import assert_same_rows, run_query, get_reference_sql

JOBS_WITH_REFERENCE_SQL = [
    job for job in discover_jobs().values() if get_reference_sql(job)
]


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_typical_tables(spark, small_dir, job):
    assert_same_rows(
        job(spark, small_dir), run_query(small_dir, get_reference_sql(job))
    )


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_cases_with_auto_broadcast_disabled(
    spark, configure, awkward_dir, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = run_query(awkward_dir, get_reference_sql(job))
    assert expected.num_rows > 0
    assert_same_rows(job(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "job", [job for job in JOBS_WITH_REFERENCE_SQL if job is not standardize_features]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_same_rows(
        job(spark, empty_dir), run_query(empty_dir, get_reference_sql(job))
    )


def test_standardize_features_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(EmptyTrainingSetError):
        standardize_features(spark, empty_dir)
