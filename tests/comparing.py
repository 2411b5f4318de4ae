"""Helpers for order-insensitive table comparison and for querying the input tables in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyweir.sources.tables import SCHEMAS, get_table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if Path(get_table_path(data_dir, name)).exists():
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        non_float_values = [
            value for value, is_float in zip(row, float_mask) if not is_float
        ]
        return repr(non_float_values), repr(
            [
                value and round(value, 4)
                for value, is_float in zip(row, float_mask)
                if is_float
            ]
        )

    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and small floating-point errors."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
