"""Shared fixtures for the Spark session and test data."""

import os

import pytest

from tocsin.operators import joins, ordering
from tocsin.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone other than UTC or Kyiv to expose time zone dependencies."""
    session = build_session(
        "tocsin tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def huge_data(monkeypatch):
    """Lower thresholds so small inputs trigger salting, shuffle joins and multi-task sorts."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 5)
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 3)
