"""Revenue over time, by shopping hour and by payment method. Null amounts count as 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import select_dated_sales, utc_month, weekday_name
from tillhouse.functions.measures import as_double, safe_divide, total


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Compute daily revenue, its change from the prior sales day, and 7-day and running totals."""
    by_day = Window.orderBy(F.unix_date("sale_date"))
    revenue = F.col("revenue")
    return (
        select_dated_sales(facts)
        .groupBy("sale_date")
        .agg(total().alias("revenue"))
        .select(
            "sale_date",
            as_double(revenue).alias("revenue"),
            as_double(revenue - F.lag(revenue).over(by_day)).alias("revenue_change"),
            as_double(F.sum(revenue).over(by_day.rangeBetween(-6, 0))).alias(
                "revenue_7d"
            ),
            as_double(F.sum(revenue).over(by_day)).alias("cumulative_revenue"),
        )
    )


def compute_average_order_value(facts: DataFrame) -> DataFrame:
    """Compute the average order value per month, plus a grand total row labeled 'ALL'.

    Each fact row with a non-null amount counts as one order.
    """
    orders = facts.filter("purchase_amount IS NOT NULL").select(
        utc_month().alias("month"), "purchase_amount"
    )
    # An all-null row guarantees a grand total for empty input without affecting the aggregates.
    null_row = facts.sparkSession.sql("SELECT NULL, NULL")
    month_label = F.expr(
        "IF(grouping(month) = 1, 'ALL', left(string(month), 7)) AS sale_month"
    )
    return (
        orders.union(null_row)
        .rollup("month")
        .agg(
            month_label,
            total().alias("revenue"),
            F.count("purchase_amount").alias("transactions"),
        )
        .filter("sale_month IS NOT NULL")
        .select(
            "sale_month",
            as_double("revenue").alias("revenue"),
            "transactions",
            safe_divide("revenue", "transactions").alias("average_order_value"),
        )
    )


def summarize_by_weekday_and_hour(facts: DataFrame) -> DataFrame:
    """Aggregate transactions, revenue and distinct customers by weekday and ``purchase_hour``."""
    hourly_sales = (
        select_dated_sales(facts.filter("purchase_hour >= 0 AND purchase_hour <= 23"))
        .groupBy(F.weekday("sale_date").alias("weekday_no"), "purchase_hour")
        .agg(
            F.count("*").alias("transactions"),
            as_double(total()).alias("revenue"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )
    weekday_total = F.sum("transactions").over(Window.partitionBy("weekday_no"))
    return hourly_sales.select(
        weekday_name(F.col("weekday_no")).alias("day_name"),
        *hourly_sales.columns[1:],
        safe_divide("transactions", weekday_total).alias("share_of_day"),
    )


def compute_payment_mix(facts: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """Compute each payment method's monthly transactions and revenue, and its share of both."""
    by_month = Window.partitionBy("sale_month")
    return (
        facts.filter("purchase_date IS NOT NULL")
        .groupBy(utc_month().alias("sale_month"), "payment_method_id")
        .agg(F.count("*").alias("transactions"), total().alias("revenue"))
        .join(payment_methods, "payment_method_id", "left")
        .select(
            "sale_month",
            "payment_method_id",
            "payment_method",
            "transactions",
            as_double("revenue").alias("revenue"),
            safe_divide("transactions", F.sum("transactions").over(by_month)).alias(
                "transaction_share"
            ),
            safe_divide("revenue", F.sum("revenue").over(by_month)).alias(
                "revenue_share"
            ),
        )
    )
