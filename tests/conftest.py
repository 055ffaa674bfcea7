"""Shared fixtures: one local Spark session and the smallest tables."""

from __future__ import annotations

import tempfile

import pytest
from record_helpers import DATA_DIR

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[*]",
        shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(DATA_DIR / "sf0.001")
