"""Incremental streaming updates to small tables of additive measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.storage.table import Table


def increment_totals(table: Table, deltas_df: DataFrame, label: str) -> None:
    """Add ``deltas_df``, which must have the table's columns, to the stored totals by key.

    The overwrite uses ``label`` as an idempotency key, so a replayed batch is not double-counted.
    The deltas are still materialized on a replay, because Spark commits state during evaluation.
    """
    spec = table.spec
    sum_exprs = [
        F.sum(name).alias(name) for name in spec.columns if name not in spec.key
    ]
    with scratch_scope(table.spark):
        combined_df = table.read().unionByName(
            materialize(deltas_df.groupBy(*spec.key).agg(*sum_exprs))
        )
        table.replace(combined_df.groupBy(*spec.key).agg(*sum_exprs), label)
