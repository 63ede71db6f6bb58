"""Helpers for collecting and comparing test results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

from tests.books import SOURCES


def _sort_key(row):
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def collect_sorted_values(df, column) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def assert_same_rows(df, expected) -> None:
    """Assert that rows match in any order: doubles within a tolerance, other values exactly."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        normalized_row = tuple(
            (
                want
                if isinstance(got, float)
                and math.isclose(got, want or 0, abs_tol=1e-12)
                else got
            )
            for got, want in zip(actual_row, expected_row, strict=True)
        )
        assert normalized_row == expected_row
        assert [value is None for value in actual_row] == [
            value is None for value in expected_row
        ]
    assert len(actual) == len(expected)


def load_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Load every table in ``folder`` into an in-memory DuckDB database under the same name."""
    connection = duckdb.connect()
    for source in SOURCES:
        connection.read_parquet(str(Path(folder, f"{source.name}.parquet"))).create(
            source.name
        )
    return connection
