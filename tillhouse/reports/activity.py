"""Customer activity reports over dated facts: cohorts, rolling activity and purchase sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import select_dated_sales
from tillhouse.functions.measures import as_double, is_campaign_sale, safe_divide, total
from tillhouse.operators.ordered import Ordering

ACTIVITY_PERIODS = (1, 7, 28)


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-purchase month, split by campaign acquisition."""
    customer_months = (
        select_dated_sales(facts)
        .groupBy("customer_id", F.trunc("sale_date", "month").alias("month"))
        .agg(
            total().alias("revenue"),
            F.min(F.when(is_campaign_sale(), F.col("sale_date")))
            .eqNullSafe(F.min("sale_date"))
            .alias("starts_in_campaign"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    cohort_cols = ["cohort_month", "won_in_campaign"]
    activity = (
        customer_months.select(
            F.first("month").over(customer_window).alias("cohort_month"),
            F.first("starts_in_campaign")
            .over(customer_window)
            .alias("won_in_campaign"),
            "month",
            "revenue",
        )
        .groupBy(*cohort_cols, "month")
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy(cohort_cols).orderBy("month")
    )
    return activity.select(
        *cohort_cols,
        F.expr("int(months_between(month, cohort_month)) AS months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        as_double("revenue").alias("revenue"),
    )


def count_active_customers(facts: DataFrame) -> DataFrame:
    """Return exact counts of 1-, 7- and 28-day active customers and new customers per sale date.

    A visit keeps its customer active until their next visit or the end of the period, whichever
    comes first. A customer's intervals never overlap, so a running sum of start and end events
    counts distinct customers without exploding each visit into 28 rows.
    """
    day, period = F.col("sale_date"), F.col("period")
    intervals = _count_visits_by_gap(facts).withColumn(
        "period", F.explode(F.lit(list(ACTIVITY_PERIODS)))
    )
    start_event = F.struct(day, intervals.visits.alias("change"), "first_visits")
    end_event = F.struct(
        F.date_add(day, F.least("gap", period)).alias("sale_date"),
        (-intervals.visits).alias("change"),
        F.lit(None).alias("first_visits"),
    )
    daily_deltas = (
        intervals.select(period, F.inline(F.array(start_event, end_event)))
        .groupBy(day)
        .agg(
            *(
                total(F.when(period == n, F.col("change"))).alias(f"_{n}")
                for n in ACTIVITY_PERIODS
            ),
            F.sum(F.when(period == ACTIVITY_PERIODS[0], F.col("first_visits"))).alias(
                "new"
            ),
        )
    )
    running_window = Window.orderBy(day)
    active_counts = (
        F.sum(f"_{n}").over(running_window).alias(f"active_{n}d")
        for n in ACTIVITY_PERIODS
    )
    # Only start events carry first_visits, so days without sales have a null count and are dropped.
    return daily_deltas.select(
        day, *active_counts, daily_deltas.new.alias("new_customers")
    ).dropna(subset="new_customers")


def build_purchase_sequence(facts: DataFrame) -> DataFrame:
    """Number each customer's purchases, adding running spend and days since the previous one."""
    purchase_order = Ordering(
        ("customer_id",), ("sale_date", "purchase_hour", "transaction_id")
    )
    purchases = select_dated_sales(facts).select(
        *purchase_order.group, *purchase_order.order, "purchase_amount"
    )
    return purchase_order.scan(
        purchase_order.slice_large(purchases),
        running={"purchase_no": F.lit(1), "spend": F.expr("nvl(purchase_amount, 0)")},
        previous={"previous_date": F.col("sale_date")},
    ).selectExpr(
        "transaction_id",
        "customer_id",
        "sale_date",
        "purchase_no",
        "double(spend) AS running_spend",
        "datediff(sale_date, previous_date) AS days_since_previous",
    )


def _count_visits_by_gap(facts: DataFrame) -> DataFrame:
    """Count ``visits`` and ``first_visits`` by date and ``gap`` to the customer's next visit."""
    customer_window = Window.partitionBy("customer_id").orderBy("sale_date")
    gap_days = F.datediff(F.lead("sale_date").over(customer_window), "sale_date")
    return (
        select_dated_sales(facts)
        .select("customer_id", "sale_date")
        .distinct()
        .select(
            "sale_date",
            F.least(gap_days, F.lit(max(ACTIVITY_PERIODS))).alias("gap"),
            (F.row_number().over(customer_window) == 1).alias("is_first"),
        )
        .groupBy("sale_date", "gap")
        .agg(F.count("*").alias("visits"), F.count_if("is_first").alias("first_visits"))
    )
