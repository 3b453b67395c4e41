"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from tillcast.sources.schemas import INPUT_TABLES

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9


def run_sql(statement: str, data_dir) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the input tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir) -> None:
    columns, rows = run_sql(statement, data_dir)
    assert actual_df.columns == columns
    assert_same_rows(actual_df, rows)


def assert_same_rows(actual, expected, tolerance: float = RELATIVE_TOLERANCE) -> None:
    """Assert that the rows match, ignoring order. The tolerance applies only to doubles."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            row, expected_row, tolerance
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(_to_tuples, rows), key=_sort_key)


def _to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_tuples, value)) if isinstance(value, list | tuple) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by exactly compared columns first, so floating-point error can't reorder rows."""
    exact_values = [
        str(value) for value in row if not isinstance(value, float | tuple | None)
    ]
    return exact_values, [str(value) for value in row]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=ABSOLUTE_TOLERANCE
        )
    return actual == expected
