"""Helpers for comparing DataFrames against expected rows and DuckDB query results."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from reeltally.sources.tables import TABLE_SCHEMAS, get_table_path


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def sort_rows(rows: Iterable) -> list[tuple]:
    """Sort rows by their non-float values, then by their floats, with nulls first."""

    def sort_key(row: tuple):
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, type(value).__name__, value) for value in values]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual_df: DataFrame, expected: Iterable) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual_rows = sort_rows(actual_df.collect())
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert is_equal, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra: {actual_rows[len(expected_rows) :]}, missing: {expected_rows[len(actual_rows) :]}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the SQL query result."""
    columns, rows = run_sql(data_dir, sql)
    assert actual_df.columns == columns, f"got {actual_df.columns}, expected {columns}"
    assert_rows_equal(actual_df, rows)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
