"""Helpers for comparing query results regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def assert_same_rows(
    actual: pa.Table | Iterable[tuple],
    expected: pa.Table | Iterable[tuple],
    tolerance=1e-9,
) -> None:
    """Assert that the rows match in any order, allowing only floats to differ within `tolerance`."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert _column_types(actual) == _column_types(
            expected
        ), f"{_column_types(actual)} != {_column_types(expected)}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        rows_match = actual_row == expected_row or all(
            _is_close(*pair, tolerance) for pair in pairs
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(rows: pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(actual, wanted, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float | int):
        return math.isclose(actual, wanted, rel_tol=tolerance, abs_tol=tolerance)
    return actual == wanted
