from __future__ import annotations

import os
from pathlib import Path

import pytest

from gridcrest.session import build_session
from tests.samples import generate_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Toronto",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # On tiny tables the C2 JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Dataset with several years of history, enough to train models."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Dataset with enough archived forecasts of actual peaks to measure forecast skill."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(small_dir, tmp_path_factory) -> str:
    """The small dataset plus synthetic rows with ties, nulls, duplicates and corrupt values."""
    return write_tables(
        tmp_path_factory.mktemp("messy"),
        small_dir,
        generate_dirty_tables(),
        keep_given=True,
    )


@pytest.fixture
def make_tables(small_dir, tmp_path_factory):
    """Return a factory that writes a data directory with only the given rows; unspecified tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), small_dir, rows_by_table, keep_given=False
    )
