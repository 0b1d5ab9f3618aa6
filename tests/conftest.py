"""Shared fixtures: one local session per test run and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from taxilake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="taxilake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(tables_root) -> str:
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tables_root) -> str:
    return f"{tables_root}/odd"


@pytest.fixture()
def scratch(spark) -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
