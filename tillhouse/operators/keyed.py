"""Operators for deduplicating by key and joining on nullable keys.

Deduplication uses aggregation rather than a window, so the rows of a hot key are reduced map-side,
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def build_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str], *, null_is_key: bool = False
) -> Column:
    """Build an equi-join condition for two aliased DataFrames, null-safe if ``null_is_key``."""
    operator = "<=>" if null_is_key else "="
    return F.expr(
        " AND ".join(
            f"{left_alias}.{name} {operator} {right_alias}.{name}" for name in keys
        )
    )


def left_join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of ``right_df`` to ``left_df`` with a null-safe left join."""
    joined = left_df.alias("kept").join(
        right_df.alias("extra"),
        build_join_condition("kept", "extra", keys, null_is_key=True),
        "left",
    )
    return joined.select(
        "kept.*", *(f"extra.{name}" for name in right_df.columns if name not in keys)
    )


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return one row per key, with ``first`` columns from its first row and ``last`` from its last.

    Each set of columns comes from a single row, including nulls. ``order_by`` is a list of SQL
    expressions; rows with the same key that tie on it must be exact duplicates. Additional
    ``aggregates`` are computed in the same pass.
    """
    sort_key = f"struct({', '.join(order_by)})"
    columns_by_agg = {
        agg_name: columns
        for agg_name, columns in (("min", first), ("max", last))
        if columns
    }
    aggregated = df.groupBy(*keys).agg(
        *(
            F.expr(
                f"{agg_name}_by(struct({', '.join(columns)}), {sort_key}) AS _{agg_name}"
            )
            for agg_name, columns in columns_by_agg.items()
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(
        *keys, *(f"_{agg_name}.*" for agg_name in columns_by_agg), *aggregates
    )


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return aggregate_by_key(
        df, keys, order_by, first=[name for name in df.columns if name not in keys]
    )


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return aggregate_by_key(
        df, keys, order_by, last=[name for name in df.columns if name not in keys]
    )


def anti_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    *,
    null_is_key: bool = False,
) -> DataFrame:
    """Return the rows of ``left_df`` with no matching key in ``right_df``."""
    condition = build_join_condition("new", "known", keys, null_is_key=null_is_key)
    return left_df.alias("new").join(right_df.alias("known"), condition, "left_anti")


def semi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    *,
    null_is_key: bool = False,
) -> DataFrame:
    """Return the rows of ``left_df`` with a matching key in ``right_df``."""
    condition = build_join_condition("new", "known", keys, null_is_key=null_is_key)
    return left_df.alias("new").join(right_df.alias("known"), condition, "left_semi")
