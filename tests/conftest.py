"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from functools import partial

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_CONF
from txrisk.session import build_session, settings
from txrisk.sources.extracts import read_extract
from txrisk.sources.warehouse import Warehouse

# The tests run thousands of tiny jobs, so the JVM's optimising compiler only adds overhead.
FAST_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms3g -XX:MetaspaceSize=1g"
)


@pytest.fixture(scope="session")
def spark():
    """Create a local session that retries failed tasks once, to mimic cluster retries."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
    }
    session = build_session("txrisk tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to exported tables with a few thousand rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to exported tables with enough laundering cases to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write tables with edge-case rows and hot keys, and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def odd(spark, odd_dir):
    """Return a function that reads an edge-case table by name."""
    return partial(read_extract, spark, odd_dir)


@pytest.fixture
def as_if_large(spark):
    """Force hot-key splitting and salting even on small test data."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
