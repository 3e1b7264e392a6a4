"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from crease.session import build_session


def tables_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "crease-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crease-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return tables_dir("sf0.01")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
