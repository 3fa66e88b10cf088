"""Shared fixtures for the text operator tests."""

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame

from loadlens.llm.tables import read_corpus_table
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns

# A running Spark session makes test timing too variable for Hypothesis deadlines.
settings.register_profile(
    "beside_spark",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def corpus(spark, medium_dir) -> DataFrame:
    return read_corpus_table(spark, medium_dir, "documents")


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture
def corpus_dir(tmp_path):
    """Return a function that writes DataFrames as Parquet tables in a temporary directory."""

    def write_tables(**tables: DataFrame) -> str:
        for name, df in tables.items():
            df.coalesce(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables
