"""Measure the impact of two warehouse policies: rejections are final and facts are immutable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_month
from tillhouse.functions.measures import as_double, total
from tillhouse.functions.rules import is_valid
from tillhouse.schemas import SALE_KEY

_KEY = list(SALE_KEY)


def summarize_rejections(
    rejected: DataFrame, raw: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count rejected sales by reason, including how many are already loaded or recoverable.

    A sale is ``recoverable`` if it is not in the fact table and its raw row is now valid. Unless
    those rows are released, the next purge deletes them and ``recoverable_revenue`` is lost.
    """
    loaded = facts.join(rejected, _KEY, "left_semi").select(
        *_KEY, F.lit(True).alias("is_fact")
    )
    corrected = raw.filter(is_valid()).select(
        *_KEY, F.col("purchase_amount").alias("corrected")
    )
    recoverable_amount = F.when(F.col("is_fact").isNull(), F.col("corrected"))
    return (
        rejected.join(loaded, _KEY, "left")
        .join(corrected, _KEY, "left")
        .groupBy("rejection_reason")
        .agg(
            F.count("*").alias("rejected"),
            F.count("is_fact").alias("loaded_before"),
            F.count(recoverable_amount).alias("recoverable"),
            as_double(total(recoverable_amount)).alias("recoverable_revenue"),
            F.max("rejected_at").alias("last_rejected_at"),
        )
    )


def restate_monthly_revenue(facts: DataFrame, raw: DataFrame) -> DataFrame:
    """Return monthly revenue as loaded and as restated with corrections from valid raw rows.

    A correction subtracts the fact's amount from its month and adds the raw row's amount to that
    row's month. Undated sales are grouped separately.
    """
    entry = F.struct(
        utc_month().alias("sale_month"), F.col("purchase_amount").alias("amount")
    )
    entries = (
        facts.select(*_KEY, entry.alias("old"))
        .join(raw.filter(is_valid()).select(*_KEY, entry.alias("new")), _KEY, "left")
        .selectExpr(
            "new IS NOT NULL AND NOT old <=> new AS is_corrected",
            "stack(3, 'loaded', old, 'out', old, 'in', new) AS (kind, entry)",
        )
        .filter("kind = 'loaded' OR is_corrected")
        .select("kind", "entry.*")
    )
    kind, amount = entries.kind, entries.amount
    return entries.groupBy("sale_month").agg(
        as_double(total(F.when(kind == "loaded", amount))).alias("loaded_revenue"),
        F.count_if(kind == "out").alias("corrected_out"),
        F.count_if(kind == "in").alias("corrected_in"),
        as_double(total(amount * F.when(kind == "out", -1).otherwise(1))).alias(
            "restated_revenue"
        ),
    )
