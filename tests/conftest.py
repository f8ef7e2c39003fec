"""Shared fixtures: the Spark session, test snapshots, warehouse and inbox."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.samples import write_snapshot
from tillhouse import Inbox, Warehouse, build_session
from tillhouse.storage.snapshot import SNAPSHOT_SCHEMAS

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use a large UTC offset to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.driver.memory": "4g",
    # Tests run thousands of tiny jobs, which the JVM's optimizing compiler only slows down.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    # The embedded Derby database would otherwise write its log into the working directory.
    session._jvm.System.setProperty("derby.stream.error.field", "java.lang.System.err")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_snapshot() -> str:
    """Synthetic sales tables with seasonality, customer preferences and a skewed customer key."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of generated tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SNAPSHOT_SCHEMAS, [])
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    for name in ("csv", "documents"):
        (tmp_path / name).mkdir()
    return Inbox(str(tmp_path / "csv"), str(tmp_path / "documents"))
