"""Descriptive discount and campaign reports. See ``models.uplift`` for causal estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    prefilter_campaign_windows,
    campaign_day,
    select_dated_sales,
)
from tillhouse.functions.measures import (
    NO_DISCOUNT,
    as_double,
    discount_type,
    is_campaign_sale,
    is_discounted,
    safe_divide,
    total,
)
from tillhouse.operators.skew import estimate_hot_keys, join_dimensions, salted_join

# A campaign's baseline is the four-week period that ends one week before it.
RUN_UP_DAYS = 7
BASELINE_DAYS = 28


def compute_volume_by_discount(facts: DataFrame) -> DataFrame:
    """Compute transactions and units per transaction, with and without a discount."""
    return (
        facts.groupBy(discount_type().alias("discount_type"))
        .agg(
            F.count("*").alias("transactions"),
            safe_divide(F.sum("quantity"), F.count("quantity")).alias(
                "units_per_transaction"
            ),
        )
        .select(
            "discount_type",
            "transactions",
            F.expr("transactions / sum(transactions) OVER () AS transaction_share"),
            "units_per_transaction",
            _ratio_to_baseline(
                "units_per_transaction", f"discount_type = '{NO_DISCOUNT}'"
            ).alias("uplift"),
        )
    )


def compute_campaign_effect(facts: DataFrame) -> DataFrame:
    """Compute revenue and transactions per active day for campaign and non-campaign sales."""
    return (
        select_dated_sales(facts)
        .groupBy(is_campaign_sale().alias("is_campaign"))
        .agg(
            F.count_distinct("sale_date").alias("active_days"),
            F.count("*").alias("transactions"),
            as_double(total()).alias("revenue"),
        )
        .selectExpr(
            "*",
            "transactions / active_days AS transactions_per_day",
            "revenue / active_days AS revenue_per_day",
        )
        .withColumn(
            "revenue_lift", _ratio_to_baseline("revenue_per_day", "NOT is_campaign")
        )
    )


def compare_campaigns_by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each year's campaign day with its baseline and the previous year, by category.

    ``revenue_lift`` is campaign-day revenue divided by baseline daily revenue. ``run_up_lift`` is
    the same ratio for the preceding week's daily revenue; below 1, customers deferred purchases.
    """
    days_before = F.datediff("campaign_date", "sale_date")

    def sum_revenue_between(min_days: int, max_days: int) -> Column:
        return total(
            F.when(days_before.between(min_days, max_days), F.col("purchase_amount"))
        )

    campaign_window_sales = (
        select_dated_sales(
            prefilter_campaign_windows(facts, RUN_UP_DAYS + BASELINE_DAYS)
        )
        .withColumn("campaign_date", campaign_day(F.col("sale_date")))
        .filter(days_before.between(0, RUN_UP_DAYS + BASELINE_DAYS))
    )
    campaigns = (
        join_dimensions(campaign_window_sales, product_id=products)
        .groupBy("campaign_date", "product_category")
        .agg(
            F.count_if(days_before == 0).alias("transactions"),
            as_double(sum_revenue_between(0, 0)).alias("revenue"),
            sum_revenue_between(1, RUN_UP_DAYS).alias("run_up"),
            sum_revenue_between(RUN_UP_DAYS + 1, RUN_UP_DAYS + BASELINE_DAYS).alias(
                "usual"
            ),
        )
    )
    by_year = Window.partitionBy("product_category").orderBy(F.year("campaign_date"))
    baseline_revenue = as_double("usual") / BASELINE_DAYS
    return campaigns.select(
        "campaign_date",
        "product_category",
        "transactions",
        "revenue",
        baseline_revenue.alias("usual_revenue"),
        safe_divide("revenue", baseline_revenue).alias("revenue_lift"),
        safe_divide(as_double("run_up") / RUN_UP_DAYS, baseline_revenue).alias(
            "run_up_lift"
        ),
        (
            safe_divide("revenue", F.max("revenue").over(by_year.rangeBetween(-1, -1)))
            - 1
        ).alias("growth"),
    )


def compute_forgone_revenue(facts: DataFrame) -> DataFrame:
    """Compute list-price revenue, actual revenue and their difference per discount level."""
    return (
        facts.dropna(subset=("original_price", "quantity", "purchase_amount"))
        .groupBy(F.expr("nvl(discount_pct, 0) AS discount_pct"))
        .agg(
            F.count("*").alias("transactions"),
            # Stay one digit below the maximum precision so that the subtraction preserves scale.
            F.expr("CAST(sum(original_price * quantity) AS decimal(37, 8)) AS at_list"),
            F.sum("purchase_amount").alias("actual"),
        )
        .select(
            "discount_pct",
            "transactions",
            as_double("at_list").alias("list_revenue"),
            as_double("actual").alias("actual_revenue"),
            F.expr("double(at_list - actual) AS revenue_given_up"),
        )
        .withColumn("given_up_share", safe_divide("revenue_given_up", "list_revenue"))
    )


def compute_uplift_by_product(facts: DataFrame) -> DataFrame:
    """Compare units per discounted sale with units per full-price sale for each product."""
    discounted = F.col("discounted")
    quantity = F.col("quantity")
    return (
        facts.filter("quantity > 0")
        .withColumn("discounted", is_discounted())
        .groupBy("product_id")
        .agg(
            F.count_if(discounted).alias("discounted_sales"),
            F.count_if(~discounted).alias("full_price_sales"),
            F.sum(F.when(discounted, quantity)).alias("discounted_quantity"),
            F.sum(F.when(~discounted, quantity)).alias("full_price_quantity"),
            F.sum(F.when(discounted, F.col("discount_pct"))).alias("discount_sum"),
        )
        .filter("discounted_sales > 0 AND full_price_sales > 0")
        .selectExpr(
            "product_id",
            "discounted_sales",
            "full_price_sales",
            "double(discounted_quantity) / discounted_sales AS discounted_units",
            "double(full_price_quantity) / full_price_sales AS full_price_units",
            "discounted_units / full_price_units AS unit_uplift",
            "double(discount_sum) / discounted_sales AS mean_discount_pct",
        )
    )


def compare_prior_prices(facts: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compare each discounted sale with the product's lowest list price in the lookback period.

    The window runs over one row per product and day, which bounds partition size even for hot keys.
    """
    priced_sales = select_dated_sales(facts.filter("original_price > 0"))
    lookback_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_lows = (
        priced_sales.groupBy("product_id", "sale_date")
        .agg(F.min("original_price").alias("low"))
        .select(
            "product_id",
            "sale_date",
            F.min("low").over(lookback_window).alias("prior_low"),
        )
    )
    discounted = priced_sales.filter("discount_pct > 0")
    hot_keys = estimate_hot_keys(discounted, ["product_id", "sale_date"])
    return salted_join(
        discounted, prior_lows, hot_keys, F.xxhash64("transaction_id"), "left"
    ).select(
        "transaction_id",
        "product_id",
        "sale_date",
        "prior_low",
        safe_divide("original_price", "prior_low").alias("markup_ratio"),
        F.expr("final_price < prior_low AS is_real_saving"),
    )


def _ratio_to_baseline(measure: str, baseline_predicate: str) -> Column:
    """Divide a measure by its value in the baseline row of a two-row report."""
    return safe_divide(
        measure, F.expr(f"max(IF({baseline_predicate}, {measure}, NULL)) OVER ()")
    )
