"""Shared fixtures: one local Spark session, the test tables folders, DuckDB over them."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from revlens.sources.model import SalesModel
from tests.compare import duck_for


def data_dir(name: str) -> str:
    """A folder of test tables (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("revlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def odd_model(spark, odd_dir) -> SalesModel:
    return SalesModel.load(spark, odd_dir)


@pytest.fixture(scope="session")
def small_model(spark, small_dir) -> SalesModel:
    return SalesModel.load(spark, small_dir)


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    return duck_for(odd_dir)


@pytest.fixture(scope="session")
def small_duck(small_dir):
    return duck_for(small_dir)


@pytest.fixture()
def workdir() -> str:
    """A fresh scratch folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="revlens-test-")
