"""Mode (most frequent value) aggregates, with ties broken by ascending code point order.

Null can be the mode but ranks last in a tie. Spark's built-in ``mode`` ignores nulls and keeps a
map per group, so frequencies are counted with plain aggregations instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import WEEKDAYS

# One count column per weekday, followed by one for sales with a null date.
WEEKDAY_COUNT_COLUMNS = tuple(f"{day.lower()}_votes" for day in (*WEEKDAYS, "undated"))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the ``value_col`` with the highest ``count_col``, ignoring zero counts."""
    sort_key = f"IF({count_col} > 0, struct(-{count_col}, {value_col} IS NULL, {value_col}), NULL)"
    return F.min(F.expr(sort_key))[value_col]


def count_by_weekday(weekday_col: str) -> list[Column]:
    """Return aggregates that compute ``WEEKDAY_COUNT_COLUMNS`` from a column of weekday numbers."""
    weekday_numbers = (*range(len(WEEKDAYS)), "NULL")
    return [
        F.expr(f"count_if({weekday_col} <=> {weekday_no}) AS {count_col}")
        for weekday_no, count_col in zip(weekday_numbers, WEEKDAY_COUNT_COLUMNS)
    ]


def sum_weekday_counts() -> list[Column]:
    """Return aggregates that roll up ``WEEKDAY_COUNT_COLUMNS`` from a finer grain."""
    return [
        F.expr(f"sum({count_col}) AS {count_col}")
        for count_col in WEEKDAY_COUNT_COLUMNS
    ]


def most_frequent_weekday() -> Column:
    """Return the weekday name with the highest count in a row's ``WEEKDAY_COUNT_COLUMNS``."""
    branches = " ".join(
        f"WHEN {count_col} THEN '{day}'"
        for day, count_col in sorted(zip(WEEKDAYS, WEEKDAY_COUNT_COLUMNS))
    )
    return F.expr(f"CASE greatest({', '.join(WEEKDAY_COUNT_COLUMNS)}) {branches} END")
