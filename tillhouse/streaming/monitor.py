"""Data quality metrics: total and invalid delivery counts per source and ten-minute window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import safe_divide
from tillhouse.functions.rules import is_valid
from tillhouse.runtime.batches import run_micro_batches
from tillhouse.schemas import BIGINT, CYCLE_SECONDS, TEXT, TIMESTAMP, TableSpec, schema
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.totals import increment_totals

DELIVERY_QUALITY = TableSpec(
    "live",
    "delivery_quality",
    schema(
        period_start=TIMESTAMP,
        source_kind=TEXT,
        deliveries=BIGINT,
        invalid_deliveries=BIGINT,
    ),
    ("period_start", "source_kind"),
)
COUNTED_DELIVERIES = TableSpec(
    "live",
    "counted_deliveries",
    schema(DELIVERY_QUALITY.schema, delivery_id=BIGINT),
    ("delivery_id",),
)


def monitor_quality(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``DELIVERY_QUALITY``, counting duplicate deliveries only once.

    Duplicates share the same ``landed_at``, so each batch is deduplicated only against deliveries
    from its earliest window onward. Older files are skipped using Parquet statistics.
    """
    counted_table = warehouse.table(COUNTED_DELIVERIES)
    metrics_table = warehouse.table(DELIVERY_QUALITY)

    def update_metrics(batch_df: DataFrame, label: str) -> None:
        min_period_start = batch_df.agg(F.min("period_start")).scalar()
        recent_df = counted_table.read().filter(
            F.col("period_start") >= min_period_start
        )
        new_df = counted_table.append(
            batch_df.distinct().join(recent_df, "delivery_id", "left_anti"), label
        )
        increment_totals(metrics_table, new_df, label)

    period_start_sql = (
        f"floor(unix_seconds(landed_at) / {CYCLE_SECONDS}) * {CYCLE_SECONDS}"
    )
    flagged_df = deliveries.select(
        "delivery_id",
        F.expr(f"timestamp_seconds({period_start_sql}) AS period_start"),
        "source_kind",
        F.lit(1).alias("deliveries"),
        (~is_valid()).cast("int").alias("invalid_deliveries"),
    )
    return run_micro_batches(
        flagged_df,
        update_metrics,
        warehouse.progress_folder(metrics_table.spec.name),
        every=every,
    )


def quality_figures(warehouse: Warehouse) -> DataFrame:
    """Return the latest quality metrics with ``invalid_share``, including the open window."""
    metrics_df = warehouse.read(DELIVERY_QUALITY)
    return metrics_df.withColumn(
        "invalid_share", safe_divide("invalid_deliveries", "deliveries")
    )
