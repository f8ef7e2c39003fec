"""Pairwise joins within buckets, with salting to spread skewed buckets across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import join_dimensions
from tillhouse.runtime.scratch import materialize

TILE_ROWS = 2048


def join_in_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    hash_col: str,
    condition: Column,
    how: str = "inner",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join on ``bucket`` and ``condition``, with the sides aliased as ``one`` and ``other``.

    ``left_df`` must be a subset of ``right_df`` or equal to it. Both sides of a skewed bucket are
    split into chunks of about ``tile_rows`` rows by the hash of ``hash_col``, and each pair of
    left and right chunks gets its own salted join key.
    """
    num_salts = F.ceil(F.count("*") / tile_rows).alias("parts")
    skewed_buckets = materialize(
        right_df.groupBy("bucket").agg(num_salts).filter("parts > 1")
    )

    def add_tile_keys(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        num_salts = F.coalesce("parts", F.lit(1))
        return (
            join_dimensions(df, bucket=skewed_buckets)
            .withColumn(salt_col, F.pmod(F.xxhash64(hash_col), num_salts))
            .withColumn(replica_col, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        )

    join_keys = ["bucket"]
    if not skewed_buckets.isEmpty():
        join_keys += ["tile_row", "tile_column"]
        left_df = add_tile_keys(left_df, "tile_row", "tile_column")
        right_df = add_tile_keys(right_df, "tile_column", "tile_row")
    same_tile = [F.col(f"one.{key}") == F.col(f"other.{key}") for key in join_keys]
    # Use a sort-merge join: a broadcast would run all comparisons in a small table's few scan tasks.
    return left_df.alias("one").join(
        right_df.hint("merge").alias("other"), [*same_tile, condition], how
    )
