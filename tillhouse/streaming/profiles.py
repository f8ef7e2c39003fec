"""Customer profiles updated incrementally from a stream of sales facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_day
from tillhouse.functions.measures import round_to_units
from tillhouse.functions.votes import count_by_weekday, most_frequent_weekday
from tillhouse.runtime.batches import run_micro_batches
from tillhouse.schemas import BIGINT, DATE, DOUBLE, TEXT, TableSpec, schema
from tillhouse.storage.warehouse import Warehouse

LIVE_CUSTOMER_PROFILE = TableSpec(
    "live",
    "live_customer_profile",
    schema(
        customer_id=TEXT,
        total_amount=DOUBLE,
        total_items=BIGINT,
        transaction_count=BIGINT,
        last_purchase_day=DATE,
        preferred_buying_day=TEXT,
    ),
    ("customer_id",),
)


def maintain_customer_profiles(
    warehouse: Warehouse, facts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update spend, units and preferred weekday in ``LIVE_CUSTOMER_PROFILE``.

    State size per customer is constant (about a dozen values), regardless of their fact count. Each
    batch upserts the full profiles of the affected customers, so replays are idempotent.
    """
    table = warehouse.table(LIVE_CUSTOMER_PROFILE)
    profiles_df = (
        facts.withColumn("sale_date", utc_day())
        .withColumn("weekday_no", F.weekday("sale_date"))
        .groupBy("customer_id")
        .agg(
            F.sum("purchase_amount").alias("total_amount"),
            round_to_units(F.sum("quantity")).alias("total_items"),
            F.count("*").alias("transaction_count"),
            F.max("sale_date").alias("last_purchase_day"),
            *count_by_weekday("weekday_no"),
        )
        .withColumn("preferred_buying_day", most_frequent_weekday())
    )
    return run_micro_batches(
        profiles_df,
        lambda batch_df, _: table.upsert(batch_df),
        warehouse.progress_folder(table.spec.name),
        every=every,
        output_mode="update",
    )


def live_customer_profiles(warehouse: Warehouse) -> DataFrame:
    """Return the customer profiles as of the latest micro-batch."""
    return warehouse.read(LIVE_CUSTOMER_PROFILE)
