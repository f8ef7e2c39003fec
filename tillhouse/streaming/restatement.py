"""Streaming discount metrics that account for corrected sales.

Corrections are applied as a changelog: each new version of a sale emits a retraction of the old
values and an entry with the new values. The totals are running sums of those entries. Each
transaction's versions are kept in Spark's state store, so earlier batches are never reread.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_day
from tillhouse.functions.measures import as_double, discount_type, round_to_units
from tillhouse.functions.rules import is_valid
from tillhouse.runtime.batches import run_micro_batches, state_on_disk
from tillhouse.schemas import (
    BIGINT,
    DATE,
    DELIVERY_ORDER,
    NUMBER,
    SALE_KEY,
    TEXT,
    TOTAL,
    TableSpec,
    schema,
)
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import versions
from tillhouse.streaming.totals import increment_totals

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(versions)

DISCOUNT_TOTALS = TableSpec(
    "live",
    "discount_totals",
    schema(
        sale_date=DATE,
        discount_type=TEXT,
        quantity=TOTAL,
        amount=TOTAL,
        transactions=BIGINT,
    ),
    ("sale_date", "discount_type"),
    null_is_key=True,
)


def maintain_discount_figures(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``DISCOUNT_TOTALS`` to reflect the latest valid delivery of each transaction."""
    totals_table = warehouse.table(DISCOUNT_TOTALS)

    def update_totals(batch_df: DataFrame, label: str) -> None:
        deltas_df = batch_df.selectExpr(
            "date_from_unix_date(version.day) AS sale_date",
            "version.discount_type",
            "sign * version.quantity AS quantity",
            "sign * version.purchase_amount AS amount",
            "sign AS transactions",
        )
        increment_totals(totals_table, deltas_df, label)

    valid_df = (
        deliveries.filter("transaction_id IS NOT NULL")
        .filter(is_valid())
        .select(
            *SALE_KEY,
            *DELIVERY_ORDER,
            F.unix_date(utc_day()).alias("day"),
            discount_type().alias("discount_type"),
            *(F.col(name).cast(NUMBER) for name in ("quantity", "purchase_amount")),
        )
    )
    changelog_df = _entries(
        valid_df.mapInArrow(versions.newest_in_batches, valid_df.schema)
    )
    checkpoint_dir = warehouse.progress_folder("discount_versions")
    with state_on_disk(deliveries.sparkSession):
        return run_micro_batches(
            changelog_df,
            update_totals,
            checkpoint_dir,
            every=every,
            output_mode="update",
        )


def _entries(deliveries: DataFrame) -> DataFrame:
    """Emit the latest (+1) and previously applied (-1) version of each transaction in a batch.

    A running maximum would lose the version to retract, so the state keeps all versions. Each is
    tagged with its batch timestamp, which Spark checkpoints and reuses on a replay.
    """
    batch_ts = F.current_timestamp()
    version = F.struct(*deliveries.drop(*SALE_KEY).columns, batch_ts.alias("batch"))
    return (
        deliveries.withColumn("version", version)
        .groupBy(*SALE_KEY)
        .agg(F.collect_list("version").alias("known"))
        .select(
            F.array_max("known").alias("newest"),
            F.array_max(F.filter("known", lambda v: v["batch"] != batch_ts)).alias(
                "posted"
            ),
        )
        .selectExpr("stack(2, 1, newest, -1, posted) AS (sign, version)")
        .filter("version IS NOT NULL")
    )


def discount_figures(warehouse: Warehouse) -> DataFrame:
    """Return the latest units, revenue and transaction counts by day and discount type."""
    return (
        warehouse.read(DISCOUNT_TOTALS)
        .filter("transactions > 0")
        .select(
            *DISCOUNT_TOTALS.key,
            round_to_units(F.col("quantity")).alias("total_quantity"),
            as_double("amount").alias("total_amount"),
            F.col("transactions").alias("transaction_count"),
        )
    )
