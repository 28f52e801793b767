"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from regwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="regwatch-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # Tests own their shared folder: a fresh one per run.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tmp_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
