"""Audits of the delivery history, which the raw table loses by keeping one row per sale.

Rows with the same ``delivery_id`` are duplicates and are counted once in every audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_day
from tillhouse.functions.rules import violated_rules, is_valid, rejection_reason
from tillhouse.schemas import (
    CSV_SOURCE,
    DELIVERY_ORDER,
    DOCUMENT_SOURCE,
    SALE_COLUMNS,
    SALE_KEY,
)


def find_rule_violations(deliveries: DataFrame) -> DataFrame:
    """Return invalid deliveries with the first violation's reason and all violated rule numbers."""
    return (
        deliveries.filter(~is_valid())
        .select(
            "delivery_id",
            "transaction_id",
            rejection_reason().alias("rejection_reason"),
            violated_rules().alias("broken_rules"),
        )
        .distinct()
    )


def find_source_conflicts(deliveries: DataFrame) -> DataFrame:
    """Find transactions whose latest CSV row and document conflict, with the differing columns."""
    compare_cols = [name for name in SALE_COLUMNS if name not in SALE_KEY]
    version_sql = f"struct({', '.join([*DELIVERY_ORDER, *compare_cols])})"
    diff_sql = ", ".join(
        f"IF(file.{name} <=> doc.{name}, NULL, '{name}')" for name in compare_cols
    )
    return (
        deliveries.filter("transaction_id IS NOT NULL")
        .groupBy(*SALE_KEY)
        .agg(
            F.expr(
                f"max({version_sql}) FILTER (WHERE source_kind = '{CSV_SOURCE}') AS file"
            ),
            F.expr(
                f"max({version_sql}) FILTER (WHERE source_kind = '{DOCUMENT_SOURCE}') AS doc"
            ),
        )
        .filter("file IS NOT NULL AND doc IS NOT NULL")
        .selectExpr(
            *SALE_KEY,
            "file.delivery_id AS csv_delivery_id",
            "doc.delivery_id AS document_delivery_id",
            f"concat_ws(',', {diff_sql}) AS differing_columns",
            "doc.purchase_amount - file.purchase_amount AS amount_gap",
        )
        .filter("differing_columns <> ''")
    )


def summarize_late_arrivals(deliveries: DataFrame) -> DataFrame:
    """Count deliveries, transactions and affected mart days by cycle and delay band (in days)."""
    delays = deliveries.select(
        *DELIVERY_ORDER,
        "transaction_id",
        utc_day().alias("sale_date"),
        F.datediff(utc_day("landed_at"), utc_day()).alias("delay"),
    ).distinct()
    delay_band = F.expr(
        """CASE WHEN delay IS NULL THEN 'undated' WHEN delay < 0 THEN 'future'
        WHEN delay <= 1 THEN '0-1' WHEN delay <= 7 THEN '2-7' WHEN delay <= 30 THEN '8-30'
        ELSE '31+' END AS delay_band"""
    )
    return delays.groupBy("cycle_no", delay_band).agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("sale_date").alias("days_touched"),
        F.max("delay").alias("max_delay_days"),
    )
