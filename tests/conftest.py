"""Shared fixtures: the Spark session, sample snapshots and small DataFrame factories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from meshgauge.session import build_session
from meshgauge.sources.warehouse import Warehouse
from tests.support.messy import write_messy_snapshot
from tests.support.records import make_df, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "meshgauge-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample snapshots sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_snapshot(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_snapshot(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_snapshot(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def messy_snapshot(tmp_path_factory) -> str:
    return write_messy_snapshot(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def staged(spark):
    """Return a factory that builds a ``staged_runs`` DataFrame from records."""
    return lambda *runs: make_df(spark, "staged_runs", runs)


@pytest.fixture
def outcomes(spark):
    """Return a factory that builds a ``change_outcomes`` DataFrame from rows."""
    return lambda *rows: make_df(spark, "change_outcomes", rows)
