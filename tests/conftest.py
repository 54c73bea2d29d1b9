"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from shopflow.session import create_session

    # Tests own their checkpoint folder; jobs put their tables under it.
    root = tempfile.mkdtemp(prefix="shopflow-tests-")
    session = create_session("local[4]", app_name="shopflow-tests", shuffle_partitions=8,
                             extra={"spark.driver.memory": "4g", "spark.checkpoint.dir": root})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    """The small scale: big enough for every edge case, quick to run."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
