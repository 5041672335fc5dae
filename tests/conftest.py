"""Shared fixtures: one local Spark session and the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tallyroll.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tallyroll-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "tallyroll-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.driver.memory": "8g",
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.tallyroll.outputDir": os.path.join(scratch, "outputs")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
