"""Customer reports: spend by segment, age group and preference, and RFM scores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import select_dated_sales
from tillhouse.functions.measures import as_double, safe_divide, total
from tillhouse.operators.keyed import left_join_null_safe
from tillhouse.operators.ordered import compute_order_statistics
from tillhouse.plans.marts import customer_profile
from tillhouse.runtime.scratch import materialize

SCORE_LEVELS = 5


def rank_segments_by_revenue(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank customer segments by revenue; ties share a rank."""
    return _rank_by_attribute(facts, customers, "customer_segment").selectExpr(
        "customer_segment",
        "double(revenue) AS revenue",
        "transactions",
        "customers",
        "rank AS revenue_rank",
    )


def rank_age_groups_by_spend(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank age groups by total spend, and include the spend per purchasing customer."""
    return _rank_by_attribute(facts, customers, "age_group").select(
        "age_group",
        as_double("revenue").alias("total_spend"),
        "customers",
        safe_divide("revenue", "customers").alias("spend_per_customer"),
        F.col("rank").alias("spend_rank"),
    )


def summarize_preferences(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute customer count, total and exact median spend by preferred category and weekday."""
    group_cols = ["preferred_category", "preferred_buying_day"]
    customer_spend = materialize(
        customer_profile(facts, products).selectExpr(
            *group_cols, "nvl(total_amount, 0) AS spend"
        )
    )
    totals = customer_spend.groupBy(group_cols).agg(
        F.count("*").alias("customers"), as_double(F.sum("spend")).alias("total_spend")
    )
    median_bounds = compute_order_statistics(
        customer_spend,
        group_cols,
        "spend",
        {"low": lambda n: n / 2, "high": lambda n: (n + 1) / 2},
    )
    medians = median_bounds.selectExpr(
        *group_cols, "double(low + high) / 2 AS median_spend"
    )
    return left_join_null_safe(totals, medians, group_cols)


def compute_rfm_scores(facts: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency (purchase days) and spend.

    A score is 1 plus one point for every full 20% of customers with a strictly lower value. Counting
    the exact quintile cutoffs below the value is equivalent, and avoids a global ranking.
    """
    customers = materialize(
        select_dated_sales(facts)
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("sale_date")).alias("last_day"),
            F.count_distinct("sale_date").alias("purchase_days"),
            total().alias("spend"),
        )
    )
    rfm_cols = {"recency": "last_day", "frequency": "purchase_days", "spend": "spend"}
    positions = {
        f"cut_{level}": partial(_quintile_position, level)
        for level in range(1, SCORE_LEVELS)
    }
    values = customers.unpivot([], list(rfm_cols.values()), "measure", "value")
    quintiles = {
        measure: cutoffs
        for measure, *cutoffs in compute_order_statistics(
            values, ["measure"], "value", positions
        ).collect()
    }

    def compute_score(measure: str) -> Column:
        points = (
            (F.col(measure) > cutoff).cast("int")
            for cutoff in quintiles.get(measure, ())
        )
        return sum(points, F.lit(1))

    return customers.select(
        "customer_id",
        (customers.agg(F.max("last_day")).scalar() - F.col("last_day")).alias(
            "recency_days"
        ),
        "purchase_days",
        as_double("spend").alias("spend"),
        *(
            compute_score(measure).alias(f"{name}_score")
            for name, measure in rfm_cols.items()
        ),
    )


def _quintile_position(level: int, customers: Column) -> Column:
    return customers * level / SCORE_LEVELS


def _rank_by_attribute(
    facts: DataFrame, customers: DataFrame, attribute: str
) -> DataFrame:
    """Aggregate by a customer attribute and rank by revenue. Unknown customers group under null."""
    return (
        facts.groupBy("customer_id")
        .agg(total().alias("revenue"), F.count("*").alias("transactions"))
        .join(customers, "customer_id", "left")
        .groupBy(attribute)
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("transactions").alias("transactions"),
            F.count("*").alias("customers"),
        )
        .selectExpr("*", "bigint(rank() OVER (ORDER BY revenue DESC)) AS rank")
    )
