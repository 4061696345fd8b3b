"""Shared Spark session and data folder fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from playmart.runtime.session import build_session
from playmart.storage.warehouse import Warehouse
from tests.support.odd_rows import generate_edge_case_tables
from tests.support.rows import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "playmart-tests",
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # A zone far from UTC and with daylight saving exposes any use of local time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast disabled, so joins run as they would on large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
