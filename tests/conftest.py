"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from ratingyard.session import build_session, overriding
from ratingyard.streaming.run import StreamRun
from tests.build import LARGE_DATA_CONF
from tests.odd_tables import EdgeCaseRowGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    # Allow one retry per task, since failed tasks would also be retried on a cluster.
    with build_session("local[*, 2]", settings) as session:
        yield session


@pytest.fixture
def as_if_large(spark: SparkSession):
    with overriding(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def run(spark: SparkSession, tmp_path) -> StreamRun:
    return StreamRun(spark, f"{tmp_path}/output", f"{tmp_path}/progress")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseRowGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
