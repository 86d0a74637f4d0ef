"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from stockroom.session import build_session


def data_dir(scale: str = "sf0.001") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="stockroom-tests-")
    session = build_session(
        "local[4]", app_name="stockroom-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": os.path.join(work, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
