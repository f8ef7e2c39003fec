"""Key range filters that let Parquet predicate pushdown skip most of a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 128

# Keys share a range if they match after trimming this many trailing characters. The finest
# granularity that stays within MAX_RANGES is used.
_TRIMMED_SUFFIX_LENGTHS = (3, 5, 7, 2**30)


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a range predicate that matches every ``key`` in ``batch`` with few false positives.

    IDs increase monotonically, so the keys of a batch fall into a few narrow ranges.
    """
    key_col, ranges = F.col(key), []
    # Coarse ranges sort first, so any granularity truncated here exceeds MAX_RANGES anyway.
    range_rows = _compute_key_ranges(batch, key).take(
        len(_TRIMMED_SUFFIX_LENGTHS) * MAX_RANGES + 1
    )
    for suffix_length in reversed(_TRIMMED_SUFFIX_LENGTHS):
        finer_ranges = [
            (row.low, row.high) for row in range_rows if row.ignored == suffix_length
        ]
        if len(finer_ranges) > MAX_RANGES:
            break
        ranges = finer_ranges
    predicates = [
        key_col.isNull() if low is None else key_col.between(low, high)
        for low, high in ranges
    ]
    return _any_of(predicates or [F.lit(False)])


def _compute_key_ranges(batch: DataFrame, key: str) -> DataFrame:
    """Compute ranges at every granularity, rolling up from the finest to scan the batch once."""

    def key_prefix(col_name: str, suffix_length: Column | int) -> Column:
        text = F.col(col_name).cast("string")
        return F.left(text, F.length(text) - suffix_length)

    return (
        batch.groupBy(key_prefix(key, _TRIMMED_SUFFIX_LENGTHS[0]))
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .withColumn("ignored", F.explode(F.lit(list(_TRIMMED_SUFFIX_LENGTHS))))
        .groupBy("ignored", key_prefix("low", F.col("ignored")))
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .orderBy(F.desc("ignored"))
    )


def _any_of(predicates: Sequence[Column]) -> Column:
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:]) if mid else predicates[0]
    )
