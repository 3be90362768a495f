"""Fixtures for the shared Spark session, sample tables and directories of synthetic tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables, write_uniform_tables
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a large UTC offset so that code that depends on the session time zone fails.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Codegen takes much of the runtime on small tables; these settings let tests reuse the generated code.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    return DataFolder(spark, tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(DataFolder(spark, tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def constant_dir(spark, tmp_path_factory) -> str:
    return write_uniform_tables(
        DataFolder(spark, tmp_path_factory.mktemp("constant")), filled=True
    )


@pytest.fixture(scope="session")
def null_dir(spark, tmp_path_factory) -> str:
    return write_uniform_tables(
        DataFolder(spark, tmp_path_factory.mktemp("null")), filled=False
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_uniform_tables(
        DataFolder(spark, tmp_path_factory.mktemp("empty")), filled=False, n_rows=0
    )


@pytest.fixture(
    params=[
        "sample",
        "awkward",
        "empty",
        *(
            pytest.param(name, marks=pytest.mark.degenerate)
            for name in ("constant", "null")
        ),
    ]
)
def data_dir(request) -> str:
    """Parametrize a test over each set of input tables."""
    return request.getfixturevalue(f"{request.param}_dir")
