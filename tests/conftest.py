"""Shared fixtures for the Spark session and the sample datasets under ``TEST_DATA_DIR``."""

import os

import pytest

from riskloom.session import build_session
from tests.support import write_dirty_tables

SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    # On tables this small, the optimising JIT compiler costs more time than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables as sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the path to the dataset with 200 training applications."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the dataset with 2,000 training applications, enough to evaluate a model."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    """Return the path to a copy of the tiny dataset with extra nulls, duplicate rows and IDs beyond double precision."""
    return write_dirty_tables(tiny_dir, tmp_path_factory.mktemp("odd"))
