"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from pitwall.session import local_session

RAW_TABLES = (
    "circuits", "race_status", "seasons", "drivers", "constructors", "races", "results",
    "sprint_results", "lap_times", "pit_stops", "qualifying", "drivers_standings",
    "constructor_results", "constructor_standings",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="pitwall-ckpt-")
    session = local_session(cores=4, memory="4g", checkpoint_dir=checkpoints)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return data_dir("odd")
