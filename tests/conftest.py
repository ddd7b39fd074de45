from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.session import create_session
from orderloom.sources.tables import Warehouse

pytest.register_assert_rewrite("tests.column_types", "tests.compare")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # The tests run many short queries, which are fastest with the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = create_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_out(spark: SparkSession) -> SparkSession:
    """Return a session with partition coalescing and auto-broadcast disabled to mimic large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
