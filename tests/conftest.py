"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cardlake.session import build_session
from cardlake.sources.inputs import Inputs
from tests import awkward_data
from tests.support import get_dataset_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "cardlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with nulls, ties, duplicates and boundary values."""
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables()
    )


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, awkward_dir: str) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every source table is empty."""
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["supplied", "awkward", "empty"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the largest supplied dataset, the edge-case tables and the empty tables."""
    return (
        get_dataset_path("sf0.1")
        if request.param == "supplied"
        else request.getfixturevalue(f"{request.param}_dir")
    )
