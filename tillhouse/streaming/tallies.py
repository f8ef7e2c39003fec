"""Detect first-seen keys in a stream using running counts in Spark's state store.

``dropDuplicates`` would keep an arbitrary row per key and send all rows of a hot key to one task.
A running count is partially aggregated before the shuffle, and a key is new if its row count in the
current batch equals its running count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUNNING_COUNT_COL = "_tally"


def with_running_counts(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add a row with ``RUNNING_COUNT_COL`` for each key in a batch. Requires update output mode."""
    counts_df = stream_df.groupBy(*key_cols).agg(F.count("*").alias(RUNNING_COUNT_COL))
    return stream_df.unionByName(counts_df, allowMissingColumns=True)


def count_batch_rows() -> Column:
    return F.count_if(F.col(RUNNING_COUNT_COL).isNull())


def is_new_key() -> Column:
    """Return a per-key aggregate expression that is true if no earlier batch contained the key."""
    return count_batch_rows() == F.max(RUNNING_COUNT_COL)
