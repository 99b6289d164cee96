"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from halfstar.session import start_session
from halfstar.sources.tables import read_table, read_valid_ratings
from tests.data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session to expose any dependence on the session time zone."""
    session = start_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # The optimizing JIT compiler costs more time than it saves on hundreds of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_ratings(spark, odd_dir):
    return read_valid_ratings(spark, odd_dir)


@pytest.fixture(scope="session")
def odd_movies(spark, odd_dir):
    return read_table(spark, odd_dir, "movies")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
