"""A streaming sales mart by day and category, built directly from deliveries.

Distinct customer counts are not additive across batches, so each customer is counted only on their
first occurrence per day and category. Each batch then only increments the stored totals, and a sale
that arrives months late costs no more to process than an on-time one.

The job chains two stateful queries. The first deduplicates transactions and stages new sales with
their current categories. The second tracks (day, category, customer) keys and updates the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import select_dated_sales
from tillhouse.functions.measures import as_double, safe_divide
from tillhouse.functions.rules import is_valid
from tillhouse.operators.skew import join_dimensions
from tillhouse.runtime.batches import StreamChain, publish_batch_once, run_micro_batches
from tillhouse.runtime.folders import Folder
from tillhouse.schemas import (
    BIGINT,
    DATE,
    DELIVERY_ORDER,
    DIM_PRODUCT,
    NUMBER,
    SALE_KEY,
    TEXT,
    TOTAL,
    TableSpec,
    schema,
)
from tillhouse.sources.lines import FILE_SOURCE_OPTIONS
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.first_deliveries import start_deduplicated_stream
from tillhouse.streaming.tallies import (
    is_new_key,
    count_batch_rows,
    with_running_counts,
)
from tillhouse.streaming.totals import increment_totals

_GROUP_KEY_SCHEMA = schema(sale_date=DATE, product_category=TEXT)
_CUSTOMER_KEY_SCHEMA = schema(_GROUP_KEY_SCHEMA, customer_id=TEXT)
_NEW_SALE_SCHEMA = schema(_CUSTOMER_KEY_SCHEMA, purchase_amount=NUMBER)
_STAGING_TRIGGER_INTERVAL = "5 seconds"

SALES_TOTALS = TableSpec(
    "live",
    "sales_totals",
    schema(_GROUP_KEY_SCHEMA, amount=TOTAL, transactions=BIGINT, customers=BIGINT),
    tuple(_GROUP_KEY_SCHEMA.names),
    null_is_key=True,
)


def maintain_sales_performance(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamChain:
    """Update ``SALES_TOTALS`` from the first valid, complete delivery of each transaction."""
    spark = warehouse.spark
    totals_table = warehouse.table(SALES_TOTALS)
    staging_dir = f"{warehouse.root}/live/new_sales"
    Folder(spark, staging_dir).create()

    def stage_sales(batch_df: DataFrame, label: str) -> None:
        enriched_df = join_dimensions(batch_df, product_id=warehouse.read(DIM_PRODUCT))
        publish_batch_once(
            enriched_df.select(_NEW_SALE_SCHEMA.names).to(_NEW_SALE_SCHEMA),
            staging_dir,
            label,
        )

    def update_totals(batch_df: DataFrame, label: str) -> None:
        deltas_df = batch_df.groupBy(_CUSTOMER_KEY_SCHEMA.names).agg(
            F.sum("purchase_amount").alias("amount"),
            count_batch_rows().alias("transactions"),
            is_new_key().cast(BIGINT).alias("customers"),
        )
        increment_totals(totals_table, deltas_df, label)

    valid_df = select_dated_sales(
        deliveries.filter(is_valid()).filter("customer_id IS NOT NULL")
    ).select(
        *SALE_KEY,
        *DELIVERY_ORDER,
        "customer_id",
        "product_id",
        "sale_date",
        "purchase_amount",
    )
    dedup_query = start_deduplicated_stream(
        valid_df, stage_sales, warehouse.progress_folder("sales"), every
    )
    new_sales_df = (
        spark.readStream.schema(_NEW_SALE_SCHEMA)
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(staging_dir)
    )
    counted_df = with_running_counts(new_sales_df, _CUSTOMER_KEY_SCHEMA.names)
    checkpoint_dir = warehouse.progress_folder("visits")
    interval = every and _STAGING_TRIGGER_INTERVAL
    totals_query = run_micro_batches(
        counted_df, update_totals, checkpoint_dir, every=interval, output_mode="update"
    )
    return StreamChain(dedup_query, totals_query)


def live_sales_performance(warehouse: Warehouse) -> DataFrame:
    """Return the totals as of the latest micro-batch, in the sales mart schema."""
    totals_df = warehouse.read(SALES_TOTALS)
    return totals_df.select(
        totals_df.sale_date.alias("purchase_date"),
        "product_category",
        as_double("amount").alias("total_amount"),
        safe_divide("amount", "transactions").alias("mean_amount"),
        totals_df.transactions.alias("transaction_count"),
        totals_df.customers.alias("unique_customers"),
    )
