"""Shared fixtures: the Spark session and the test data folders."""

import os
from pathlib import Path

import pytest

from shoptrail.session import open_session
from shoptrail.settings import BROADCAST_MAX_BYTES, HOT_KEY_MIN_ROWS, overridden
from tests.shop import generate_edge_case_tables, write_tables

# Force small inputs onto the large-scale code paths: disable broadcasts and split hot keys.
LARGE_SCALE_SETTINGS = {
    BROADCAST_MAX_BYTES.key: -1,
    HOT_KEY_MIN_ROWS.key: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with a fractional-hour UTC offset, to expose any time zone dependence."""
    session = open_session(
        "shoptrail-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd-shop"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty-shop"))


@pytest.fixture
def as_if_huge(spark):
    with overridden(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    """Run a test on both the small-scale and the large-scale code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(params=["sample", "odd"])
def data(request):
    """Provide sample data with default settings, then edge-case data with large-scale settings."""
    if request.param == "odd":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_data")
