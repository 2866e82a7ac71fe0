"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import builders


def generated_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A large, fractional-hour UTC offset exposes any dependence on local time.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and auto-broadcast joins so small inputs run like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def small():
    return generated_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return generated_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return builders.write(
        tmp_path_factory.mktemp("odd"), **builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return builders.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def planted(tmp_path_factory):
    return builders.write(
        tmp_path_factory.mktemp("planted"), **builders.make_synthetic_tables()
    )
