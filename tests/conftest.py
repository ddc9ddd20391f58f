"""Fixtures for the shared SparkSession and the sample data directories."""

import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from larder.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving, to expose any reliance on the session time zone.

    The session starts in an empty directory so that, as on a cluster, workers cannot import the library
    from the working directory.
    """
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session(
            "larder-tests",
            {
                "spark.master": "local[*]",
                "spark.driver.memory": "4g",
                "spark.sql.shuffle.partitions": "8",
                "spark.sql.session.timeZone": "America/Los_Angeles",
                "spark.ui.showConsoleProgress": "false",
            },
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
