"""Assertion helpers that compare a DataFrame with another DataFrame or a DuckDB query result."""

import math

import duckdb

from liftlake.queries.snapshot import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_result(actual, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that schemas and rows match, including duplicates. Doubles are compared with a tolerance."""
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    _assert_same_tuples(actual, expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames have the same rows, including duplicates, in the columns of ``actual``."""
    _assert_same_tuples(actual, expected.select(*actual.columns).collect())


def _assert_same_tuples(df, expected: list[tuple]) -> None:
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        assert row == other or all(
            map(_is_close, row, other)
        ), f"\n{df.columns}\n got    {row}\n wanted {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is not None, value)
        for value in (0 if isinstance(value, float) else value for value in row)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
