"""Shared fixtures: one local Spark session and the folder of the test tables."""

from __future__ import annotations

import os

import pytest

from pulsegrid.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="pulsegrid-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")
