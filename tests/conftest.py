"""Shared Spark session and market data fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from panelrank.operators.groups import MAX_GROUP_ROWS_SETTING
from panelrank.session import build_session
from tests.rough_market import write_dirty_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler, whose overhead does not pay off for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def wide_spark(spark) -> SparkSession:
    """A session with small-input optimizations disabled, so every job runs its large-scale plan."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_GROUP_ROWS_SETTING, "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    return session


@pytest.fixture(scope="session", params=["spark", "wide_spark"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_market(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small_market(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def rough_market(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("rough_market"))
    write_dirty_market(folder, seed=7)
    return folder


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
