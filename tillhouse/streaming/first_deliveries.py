"""Streaming deduplication that keeps only the first delivery of each transaction.

Duplicates can arrive at any time, so IDs are retained in Spark's state store indefinitely. Each
micro-batch looks up only its own IDs and never reads the output of earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.keyed import aggregate_by_key
from tillhouse.runtime.batches import run_micro_batches
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.schemas import (
    BIGINT,
    DELIVERY_ORDER,
    FACT_SALES,
    INT,
    SALE_SCHEMA,
    SALE_KEY,
    TableSpec,
    schema,
)
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.tallies import (
    RUNNING_COUNT_COL,
    is_new_key,
    with_running_counts,
)

ACCEPTED_SALES = TableSpec(
    "live",
    "accepted_sales",
    schema(SALE_SCHEMA, delivery_id=BIGINT, cycle_no=INT),
    SALE_KEY,
)


def start_deduplicated_stream(
    deliveries: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch(df, label)`` per batch with the first delivery of each new transaction."""
    order_by = (f"{RUNNING_COUNT_COL} IS NOT NULL", *DELIVERY_ORDER)
    value_cols = [name for name in deliveries.columns if name not in SALE_KEY]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        deduped_df = aggregate_by_key(
            batch_df, SALE_KEY, order_by, first=value_cols, is_new=is_new_key()
        )
        with scratch_scope(deliveries.sparkSession):
            # Spark commits state when a batch is evaluated, so materialize it even on a replay.
            write_batch(materialize(deduped_df.filter("is_new").drop("is_new")), label)

    counted_df = with_running_counts(deliveries.dropna(subset=SALE_KEY), SALE_KEY)
    return run_micro_batches(
        counted_df, process_batch, checkpoint_dir, every=every, output_mode="update"
    )


def accept_new_transactions(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each transaction not already in the fact table to ``ACCEPTED_SALES``, exactly once."""
    accepted_table = warehouse.table(ACCEPTED_SALES)

    def write_batch(deduped_df: DataFrame, label: str) -> None:
        accepted_table.append(warehouse.table(FACT_SALES).unseen(deduped_df), label)

    checkpoint_dir = warehouse.progress_folder(ACCEPTED_SALES.name)
    return start_deduplicated_stream(
        deliveries[ACCEPTED_SALES.columns], write_batch, checkpoint_dir, every
    )


def accepted_sales(warehouse: Warehouse) -> DataFrame:
    """Return the accepted deliveries as of the latest micro-batch."""
    return warehouse.read(ACCEPTED_SALES)
