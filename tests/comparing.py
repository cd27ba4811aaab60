"""Helpers for comparing Spark results with each other and with DuckDB results."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    """Sort nulls first, and compare floats last so rounding errors cannot reorder rows that differ in other columns."""
    exact_key = tuple(
        (value is not None, 0 if isinstance(value, float | list | None) else value)
        for value in row
    )
    return exact_key, tuple(value for value in row if isinstance(value, (float, list)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )


def collect_by_key(df: DataFrame, key_columns: list[str]) -> dict[tuple, Row]:
    """Collect the rows into a dict keyed by `key_columns`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(is_close, left, right))
    return type(left) is type(right) and left == right


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_df_equal(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_rows(actual_df, collect_sorted_rows(expected_df, *actual_df.columns))


def assert_matches_sql(df: DataFrame, sql: str, folder: Path | str) -> None:
    expected = connect_duckdb(folder).sql(sql)
    assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
    assert_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
