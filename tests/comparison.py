"""Compare Spark results with expected rows, or with SQL that DuckDB runs on the same snapshot."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone
from decimal import Decimal
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_duckdb_query(sql: str, snapshot: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the snapshot's tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(snapshot).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _normalize_and_sort(zip(*(column.to_pylist() for column in table.columns)))


def collect_records(df: DataFrame) -> list[dict]:
    return [dict(zip(df.columns, row)) for row in collect_sorted_rows(df)]


def collect_column_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = _normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, snapshot: str) -> None:
    columns, rows = run_duckdb_query(sql, snapshot)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _normalize_and_sort(rows: Iterable[tuple]) -> list[tuple]:
    def normalize(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc)
        return value

    def sort_key(value) -> tuple:
        if isinstance(value, int):
            return 1, "", value
        if isinstance(value, float | Decimal):
            return 1, "", float(f"{value:.9g}")
        return (0, "", 0) if value is None else (2, str(value), 0)

    return sorted(
        (tuple(map(normalize, row)) for row in rows),
        key=lambda row: [*map(sort_key, row)],
    )
