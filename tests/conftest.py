"""Shared fixtures: one Spark session and one set of input tables for all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyweir.plans.books import WIDE_COLUMNS, Books
from tallyweir.session import build_session
from tallyweir.sources.warehouse import Warehouse
from tests.awkward_rows import write_with_edge_case_rows
from tests.comparing import connect_duckdb

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark():
    """Create a local session that retries a failed task once, mimicking cluster retries."""
    session = build_session("local[*,2]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory containing the smallest dataset plus the edge-case rows from ``awkward_rows``."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(Path(os.environ["TEST_DATA_DIR"], "sf0.001"), tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def database(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def books(spark, data_dir) -> Books:
    return Books(spark, data_dir, keep=WIDE_COLUMNS)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
