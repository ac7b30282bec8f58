"""Shared fixtures. ``TEST_DATA_DIR`` must point to the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""

import os
from pathlib import Path

import pytest

from clickloom import build_session
from tests.support import TEST_SESSION_CONFIG, large_table_settings, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **TEST_SESSION_CONFIG,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with DST, far from UTC and the data's local zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=[None, 7], ids=["whole-keys", "sliced-keys"])
def either_path(request, spark):
    """Run a test on the small-table code path, then with all hot-key and large-aggregate code paths forced."""
    with session_settings(
        spark, large_table_settings(request.param) if request.param else {}
    ):
        yield
