"""Approximate reports built on bounded-size sketches, which avoid shuffling raw IDs or amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillhouse.functions.dates import select_dated_sales
from tillhouse.operators.skew import join_dimensions
from tillhouse.schemas import BIGINT, DATE, NUMBER, TEXT, TableSpec, schema
from tillhouse.storage.warehouse import Warehouse

DAILY_CUSTOMERS = TableSpec(
    "mart",
    "daily_customers",
    schema(
        sale_date=DATE,
        product_category=TEXT,
        transactions=BIGINT,
        customers=BinaryType(),
    ),
    ("sale_date", "product_category"),
    null_is_key=True,
)
QUANTILE_PERCENTS = (25, 50, 75, 90, 99)

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
_HLL_BITS = 14
# At this sketch size, the rank error rarely exceeds 0.02%.
_QUANTILE_SKETCH_SIZE = 2**14
# With this many counters, the frequency error is below 0.05% of the row count.
_MAX_TRACKED_IDS = 6_000
_MERGE_GROUPS = 64


def write_daily_customer_sketches(
    warehouse: Warehouse, facts: DataFrame, products: DataFrame
) -> DataFrame:
    """Write a HyperLogLog sketch of customer IDs per day and category, and return the rows."""
    daily_sketches = (
        join_dimensions(select_dated_sales(facts), "inner", product_id=products)
        .groupBy(*DAILY_CUSTOMERS.key)
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg("customer_id", _HLL_BITS).alias("customers"),
        )
    )
    return warehouse.table(DAILY_CUSTOMERS).replace(daily_sketches)


def unique_customers(daily_customers: DataFrame) -> DataFrame:
    """Estimate distinct customers at the month-category, month, category and overall grains."""
    grains = F.lit(["month_category", "month", "category", "all"])
    return (
        daily_customers.withColumn("sale_month", F.trunc("sale_date", "month"))
        .cube("sale_month", "product_category")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "unique_customers"
            ),
        )
        .select(
            "grain",
            "sale_month",
            "product_category",
            "transactions",
            "unique_customers",
        )
    )


def estimate_amount_quantiles(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the ``QUANTILE_PERCENTS`` percentiles of the sale amount per category.

    The KLL sketches store amounts as integers scaled by 10,000, so each result is an actual amount.
    """
    scale_unit = Decimal(10) ** -NUMBER.scale
    scaled_amount = (F.col("purchase_amount") * 10**NUMBER.scale).cast(BIGINT)
    probabilities = F.lit([percent / 100 for percent in QUANTILE_PERCENTS])
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch"), probabilities
    )
    return (
        join_dimensions(
            facts.filter("purchase_amount IS NOT NULL"), product_id=products
        )
        .withColumn("merge_group", _merge_group())
        .groupBy("product_category", "merge_group")
        .agg(
            F.count("*").alias("facts"),
            F.kll_sketch_agg_bigint(scaled_amount, _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("product_category")
        .agg(F.sum("facts").alias("transactions"), quantiles.alias("quantiles"))
        .select("*", F.posexplode("quantiles").alias("place", "steps"))
        .select(
            "product_category",
            F.get(F.lit(list(QUANTILE_PERCENTS)), "place").alias("quantile_pct"),
            "transactions",
            (F.col("steps") * scale_unit).cast(NUMBER).alias("amount"),
        )
    )


def estimate_heavy_hitters(facts: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find customers and products with an estimated transaction share of at least ``min_share``.

    With the default, IDs in at least 0.5% of rows are always reported and those below 0.3% never are.
    """
    kinds = ("customer", "product")
    sketch_exprs = (
        f"approx_top_k_accumulate({kind}_id, {_MAX_TRACKED_IDS}) AS {kind}"
        for kind in kinds
    )
    return (
        facts.withColumn("merge_group", _merge_group())
        .groupBy("merge_group")
        .agg(F.count("*").alias("facts"), *map(F.expr, sketch_exprs))
        .unpivot("facts", kinds, "member_kind", "sketch")
        .groupBy("member_kind")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_IDS}) AS sketch"),
            F.sum("facts").alias("total_transactions"),
        )
        .selectExpr(
            "member_kind",
            f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_IDS})) AS (member_id, transactions)",
            "total_transactions",
        )
        .filter(F.col("transactions") >= F.col("total_transactions") * min_share)
    )


def _merge_group() -> Column:
    """Return a key for two-stage aggregation, so that no task merges every partition's sketch."""
    return F.spark_partition_id() % _MERGE_GROUPS
