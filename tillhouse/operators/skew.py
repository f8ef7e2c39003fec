"""Joins for skewed data, where one key, such as the walk-in account, holds a third of the rows.

The rows of a hot key are salted into buckets, and the matching lookup row is replicated for each.
Spark's built-in skew handling uses compressed sizes, so it misses keys whose rows compress well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import fits_broadcast, get_shuffle_partitions

# A key is hot when it exceeds a quarter of the average row count per shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4
_SAMPLE_FRACTION = 0.01


def find_hot_keys(group_sizes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the hot keys and the number of salt buckets (``pieces``) for each.

    ``group_sizes`` has one row per key with its ``group_size``. The number of hot keys is bounded
    by a fixed multiple of the shuffle partition count regardless of data size, so the result
    carries a broadcast hint.
    """
    total_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        group_sizes.sparkSession
    )
    total_rows = group_sizes.agg(F.sum("group_size")).scalar()
    num_buckets = F.ceil(F.col("group_size") * total_buckets / total_rows).alias(
        "pieces"
    )
    return F.broadcast(
        materialize(group_sizes.select(*key, num_buckets).filter("pieces > 1"))
    )


def estimate_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run ``find_hot_keys`` on a small sample. The estimate affects performance, not results."""
    return find_hot_keys(
        compute_group_sizes(df.select(*key).sample(_SAMPLE_FRACTION, seed=0), key), key
    )


def join_dimensions(
    facts: DataFrame, how: str = "left", **dimensions: DataFrame
) -> DataFrame:
    """Join ``facts`` to each dimension, using its keyword as the join key: ``product_id=products``.

    A dimension is broadcast if its files are small enough. Otherwise the join salts the hot keys.
    """
    joined = facts
    for key, dimension in dimensions.items():
        if fits_broadcast(dimension):
            joined = joined.join(F.broadcast(dimension), key, how)
        else:
            hot_keys = estimate_hot_keys(facts, [key])
            joined = salted_join(
                joined, dimension, hot_keys, F.spark_partition_id(), how
            )
    return joined


def filter_multi_member_groups(
    df: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Keep groups with more than one row, adding ``group_size`` and ``first_member`` to each row."""
    group_stats = compute_group_sizes(
        df, group_cols, F.min(member_col).alias("first_member")
    )
    multi_member_groups = materialize(group_stats.filter("group_size > 1"))
    return salted_join(
        df,
        multi_member_groups,
        find_hot_keys(multi_member_groups, group_cols),
        F.xxhash64(member_col),
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup`` on the key columns of ``hot_keys``, salting only the hot keys.

    Each row's ``salt`` must be deterministic across task retries.
    """
    join_keys = [name for name in hot_keys.columns if name != "pieces"]
    num_buckets = F.coalesce("pieces", F.lit(1))

    def with_salt_bucket(side: DataFrame, bucket: Column) -> DataFrame:
        return (
            side.join(hot_keys, join_keys, "left")
            .withColumn("_piece", bucket)
            .drop("pieces")
        )

    salted = with_salt_bucket(df, F.pmod(salt, num_buckets))
    replicated_lookup = with_salt_bucket(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, "_piece"], how).drop("_piece")


def compute_group_sizes(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    return df.groupBy(*key).agg(F.count("*").alias("group_size"), *aggregates)
