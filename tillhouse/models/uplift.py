"""Estimate the causal effect of discounts on transactions and revenue.

Two effects are estimated from within-product comparisons, with standard errors clustered by
product:

* Frequency: how much more often a product sells when discounted, controlling for category
  seasonality and the campaign (``models.frequency``).
* Order size: how a discounted sale differs from full-price sales matched on product, month,
  campaign status and segment.

The frequency effect requires offer data for periods with no sales. The web shop records this but
the stores do not, so for stores it is estimated only where identifiable and is null otherwise.
Effects of unobserved confounders, such as accompanying advertising, are attributed to the discount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import campaign_day, select_dated_sales
from tillhouse.functions.measures import (
    as_double,
    is_campaign_sale,
    is_discounted,
    safe_divide,
    total,
)
from tillhouse.models.frequency import (
    STRATA_COLUMNS,
    estimate_terms_from_offers,
    estimate_terms_from_sales,
)
from tillhouse.operators.skew import join_dimensions
from tillhouse.runtime.scratch import materialize

# Clustered standard errors are unreliable with fewer products than this.
MIN_PRODUCTS = 10


def estimate_uplift_from_sales(
    facts: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate both effects and their standard errors from sales alone, per category and overall.

    ``extra_transactions`` counts incremental transactions within the ``covered_share`` of
    discounted sales; if that share is 0, it is not identifiable and is null. ``extra_revenue`` is
    their revenue plus the revenue change on the remaining discounted sales. ``matched_share`` is
    the fraction of discounted sales with a full-price match, and ``naive_revenue_gap`` is the
    unadjusted difference in revenue per sale.
    """
    strata = materialize(_aggregate_strata(facts, products, customers))
    return _estimate_effects(estimate_terms_from_sales(strata), strata)


def estimate_uplift_from_offers(
    offers: DataFrame, sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate uplift from daily ``offers``, with the schema of ``estimate_uplift_from_sales``.

    Offers with a null discount are excluded, as are sales that match none of the remaining offers.
    """
    offer_key = F.struct("product_id", "sale_date").alias("offer")
    valid_offers = offers.filter("discount_pct IS NOT NULL").withColumnRenamed(
        "offer_date", "sale_date"
    )
    is_campaign_day = (F.col("sale_date") == campaign_day(F.col("sale_date"))).cast(
        "int"
    )
    facts = materialize(
        join_dimensions(
            select_dated_sales(sales).select(
                "*", offer_key, is_campaign_day.alias("is_black_friday")
            ),
            "inner",
            offer=valid_offers.select(offer_key, "discount_pct"),
        ).drop("offer")
    )
    daily_sales = facts.groupBy("product_id", "sale_date").agg(
        F.count("*").alias("sold")
    )
    daily_offers = (
        join_dimensions(valid_offers, product_id=products)
        .join(daily_sales, ["product_id", "sale_date"], "left")
        .withColumn("is_on", is_discounted())
        .select("product_id", "product_category", "sale_date", "is_on", "sold")
        .fillna({"sold": 0})
    )
    return _estimate_effects(
        estimate_terms_from_offers(daily_offers),
        materialize(_aggregate_strata(facts, products, customers)),
    )


def _estimate_effects(frequency_terms: DataFrame, strata: DataFrame) -> DataFrame:
    is_identified = (F.sum("frequency_weight") > F.sum("noise")) & (
        F.count_if(F.col("frequency_weight") > 0) >= MIN_PRODUCTS
    )
    summary = (
        frequency_terms.join(_compute_order_size_terms(strata), "product_id")
        .rollup("product_category")
        .agg(
            F.when(F.grouping("product_category") == 1, "all")
            .otherwise("category")
            .alias("scope"),
            *_sum_columns(
                "on_sales", "off_sales", "on_amount", "off_amount", "matched"
            ),
            *_sum_columns("exposure", "covered"),
            F.when(
                is_identified,
                _estimate_weighted_effect("frequency_gain", "frequency_weight"),
            ).alias("lift"),
            _estimate_weighted_effect("units_gain", "matched").alias("units"),
            _estimate_weighted_effect("amount_gain", "matched").alias("amount"),
        )
    )
    discounted_count = summary.on_sales
    full_price_count = summary.off_sales
    incremental_count, incremental_error = (
        summary.lift[field] * summary.exposure for field in ("effect", "error")
    )
    covered_count = F.when(
        incremental_count.isNotNull(), F.least("covered", discounted_count)
    ).otherwise(0)
    baseline_count = discounted_count - incremental_count
    avg_amount = safe_divide("on_amount", discounted_count)
    amount_change = summary.amount
    frequency_revenue_error = incremental_error * (avg_amount - amount_change.effect)
    return summary.select(
        "scope",
        "product_category",
        (discounted_count + full_price_count).alias("transactions"),
        discounted_count.alias("discounted_transactions"),
        safe_divide(covered_count, discounted_count).alias("covered_share"),
        safe_divide("matched", discounted_count).alias("matched_share"),
        incremental_count.alias("extra_transactions"),
        incremental_error.alias("extra_transactions_error"),
        summary.units.effect.alias("units_per_sale_effect"),
        summary.units.error.alias("units_per_sale_error"),
        amount_change.effect.alias("revenue_per_sale_effect"),
        amount_change.error.alias("revenue_per_sale_error"),
        (avg_amount - safe_divide("off_amount", full_price_count)).alias(
            "naive_revenue_gap"
        ),
        (incremental_count * avg_amount + baseline_count * amount_change.effect).alias(
            "extra_revenue"
        ),
        F.hypot(frequency_revenue_error, baseline_count * amount_change.error).alias(
            "extra_revenue_error"
        ),
    )


def _aggregate_strata(
    facts: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum discounted and full-price sales, units and amount by product, week and stratum."""
    conditions = {"on": is_discounted(), "off": ~is_discounted()}
    measures = {
        "sales": 1,
        "units": as_double("quantity"),
        "amount": as_double("purchase_amount"),
    }
    aggregates = (
        total(F.when(condition, value)).alias(f"{prefix}_{name}")
        for prefix, condition in conditions.items()
        for name, value in measures.items()
    )
    sales = select_dated_sales(facts.dropna(subset=("quantity", "purchase_amount")))
    return (
        join_dimensions(sales, customer_id=customers)
        .withColumns(
            {"week": F.trunc("sale_date", "week"), "is_campaign": is_campaign_sale()}
        )
        .groupBy("product_id", "week", *STRATA_COLUMNS)
        .agg(F.count("*").alias("sales"), *aggregates)
        .join(products, "product_id", "left")
    )


def _compute_order_size_terms(strata: DataFrame) -> DataFrame:
    """Compute per-product totals and the gain of discounted sales over matched full-price sales."""

    def sum_gain(measure: str) -> Column:
        counterfactual = F.col("on_sales") * safe_divide(f"off_{measure}", "off_sales")
        return total(F.col(f"on_{measure}") - counterfactual).alias(f"{measure}_gain")

    totals = _sum_columns("on_sales", "off_sales", "on_amount", "off_amount")
    matched_count = total(F.when(F.col("off_sales") > 0, F.col("on_sales"))).alias(
        "matched"
    )
    return (
        strata.groupBy("product_id", F.trunc("week", "month"), *STRATA_COLUMNS)
        .agg(*totals, *_sum_columns("on_units", "off_units"))
        .groupBy("product_id")
        .agg(*totals, matched_count, sum_gain("units"), sum_gain("amount"))
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _estimate_weighted_effect(gain_column: str, weight_column: str) -> Column:
    """Estimate the ``effect`` per unit weight and its standard ``error`` from independent rows."""
    gain = F.col(gain_column)
    weight = F.col(weight_column)
    effect = safe_divide(F.sum(gain), F.sum(weight))
    num_rows = F.count_if(weight > 0)
    residual_ss = (
        F.sum(gain**2)
        - 2 * effect * F.sum(gain * weight)
        + effect**2 * F.sum(weight**2)
    )
    gain_error = F.sqrt(
        F.greatest(residual_ss, F.lit(0)) * safe_divide(num_rows, num_rows - 1)
    )
    return F.struct(
        effect.alias("effect"), safe_divide(gain_error, F.sum(weight)).alias("error")
    )
