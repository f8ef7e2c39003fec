"""Data quality checks for table constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return non-null keys that occur in more than one row, as ``key_value`` and ``row_count``."""
    duplicates = _count_by_value(df, column).filter("count > 1")
    return duplicates.selectExpr(f"string({column}) AS key_value", "count AS row_count")


def find_orphan_keys(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return non-null keys missing from ``parent_df``, as ``key_value`` and ``orphan_rows``.

    Keys are aggregated before the join, so a hot key contributes only one row.
    """
    orphans = _count_by_value(df, column).join(parent_df, column, "left_anti")
    return orphans.selectExpr(f"string({column}) AS key_value", "count AS orphan_rows")


def count_nulls(df: DataFrame, required_columns: Collection[str]) -> DataFrame:
    """Count nulls in a single scan, one row per column. Only required columns with nulls fail."""
    stats_exprs = (
        f"named_struct('column_name', '{name}', 'row_count', count(*),"
        f" 'null_count', count(*) - count({name}), 'is_required', {name in required_columns})"
        for name in df.columns
    )
    return (
        df.selectExpr(f"array({', '.join(stats_exprs)}) AS columns")
        .select(F.inline("columns"))
        .selectExpr("*", "NOT is_required OR null_count = 0 AS passed")
    )


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull()).groupBy(column).count()
