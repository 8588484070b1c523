"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spindlewatch.session import HOT_KEY_ROWS, MAX_BROADCAST_BYTES, MAX_WINDOW_ROWS
from tests import odd_tables
from tests.support import copy_models, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Create a session that forces large-scale plans on tiny tables: sliced windows, salted joins, no broadcasts."""
    session = spark.newSession()
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        MAX_BROADCAST_BYTES.key: 0,
        MAX_WINDOW_ROWS.key: 2,
        HOT_KEY_ROWS.key: 20,
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir):
    return copy_models(
        small_dir, write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    empty_tables = {name: [] for name in odd_tables.TABLES}
    return copy_models(
        small_dir, write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)
    )
