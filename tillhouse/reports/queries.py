"""Report entry points. Each one reads its input tables from a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import (
    activity,
    baskets,
    bridge,
    cube,
    customers,
    discounts,
    products,
    revenue,
    sketches,
)
from tillhouse.storage.snapshot import read_table, read_tables, create_scratch_warehouse


def revenue_trend(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily revenue with its change, 7-day rolling total and cumulative total."""
    return revenue.compute_daily_trend(read_table(spark, snapshot, "fact_sales"))


def revenue_bridge(spark: SparkSession, snapshot: str) -> DataFrame:
    """Decompose monthly revenue changes into assortment, volume, price and discount effects."""
    return bridge.compute_monthly_bridge(
        *read_tables(spark, snapshot, "fact_sales", "dim_product")
    )


def average_order_value(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the average order value per month and overall."""
    return revenue.compute_average_order_value(
        read_table(spark, snapshot, "fact_sales")
    )


def weekday_hour_pattern(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize sales by weekday and hour."""
    return revenue.summarize_by_weekday_and_hour(
        read_table(spark, snapshot, "fact_sales")
    )


def payment_method_mix(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each payment method's monthly share of transactions and revenue."""
    return revenue.compute_payment_mix(
        *read_tables(spark, snapshot, "fact_sales", "dim_payment_method")
    )


def sales_cube(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the dashboard's sales cube over month, category, segment and payment method."""
    table_names = ("fact_sales", "dim_product", "dim_customer", "dim_payment_method")
    return cube.build_sales_cube(*read_tables(spark, snapshot, *table_names))


def revenue_by_segment(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank customer segments by revenue."""
    return customers.rank_segments_by_revenue(
        *read_tables(spark, snapshot, "fact_sales", "dim_customer")
    )


def spend_by_age_group(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank age groups by total spend, and include the spend per customer."""
    return customers.rank_age_groups_by_spend(
        *read_tables(spark, snapshot, "fact_sales", "dim_customer")
    )


def customer_preference_mix(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize customer count and spend by preferred category and weekday."""
    return customers.summarize_preferences(
        *read_tables(spark, snapshot, "fact_sales", "dim_product")
    )


def customer_rfm_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend."""
    return customers.compute_rfm_scores(read_table(spark, snapshot, "fact_sales"))


def cohort_retention(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare retention between customers acquired on the campaign day and all others."""
    return activity.compute_cohort_retention(read_table(spark, snapshot, "fact_sales"))


def rolling_active_customers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count active customers over 1-, 7- and 28-day windows, and first-time buyers."""
    return activity.count_active_customers(read_table(spark, snapshot, "fact_sales"))


def customer_purchase_sequence(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each customer's purchase sequence with cumulative spend and time between purchases."""
    return activity.build_purchase_sequence(read_table(spark, snapshot, "fact_sales"))


def popular_categories(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank categories by transaction count, and include their customer reach."""
    return products.rank_categories_by_popularity(
        *read_tables(spark, snapshot, "fact_sales", "dim_product")
    )


def revenue_by_category(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each category's revenue and share of total revenue."""
    return products.compute_category_revenue(
        *read_tables(spark, snapshot, "fact_sales", "dim_product")
    )


def top_products_per_category(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return products.get_top_products(
        *read_tables(spark, snapshot, "fact_sales", "dim_product")
    )


def product_abc_classes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Assign ABC classes to products, with cutoffs at 80% and 95% of cumulative revenue."""
    return products.assign_abc_classes(read_table(spark, snapshot, "fact_sales"))


def products_bought_together(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find bundle candidates: pairs that at least three customers each bought on a single day."""
    return baskets.find_product_pairs(read_table(spark, snapshot, "fact_sales"))


def frequent_category_sets(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the category itemsets that occur in at least 0.5% of all baskets."""
    return baskets.find_category_itemsets(
        *read_tables(spark, snapshot, "fact_sales", "dim_product")
    )


def discount_volume(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare transaction count and size between discounted and full-price sales."""
    return discounts.compute_volume_by_discount(
        read_table(spark, snapshot, "fact_sales")
    )


def promotion_effectiveness(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare daily revenue and transactions between campaign and non-campaign sales."""
    return discounts.compute_campaign_effect(read_table(spark, snapshot, "fact_sales"))


def campaign_year_over_year(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare each category's campaign day with its baseline and the previous year."""
    tables = read_tables(spark, snapshot, "fact_sales", "dim_product")
    return discounts.compare_campaigns_by_category(*tables)


def discount_revenue_impact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the forgone revenue at each discount level."""
    return discounts.compute_forgone_revenue(read_table(spark, snapshot, "fact_sales"))


def discount_uplift_by_product(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare each product's units per sale with and without a discount."""
    return discounts.compute_uplift_by_product(
        read_table(spark, snapshot, "fact_sales")
    )


def prior_price_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check if each discounted price is below the product's prior 30-day minimum list price."""
    return discounts.compare_prior_prices(read_table(spark, snapshot, "fact_sales"))


def approx_unique_customers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write daily customer sketches and estimate monthly and overall distinct counts from them."""
    tables = read_tables(spark, snapshot, "fact_sales", "dim_product")
    daily_sketches = sketches.write_daily_customer_sketches(
        create_scratch_warehouse(spark, snapshot), *tables
    )
    return sketches.unique_customers(daily_sketches)


def approx_amount_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the median and other quantiles of the sale amount per category."""
    return sketches.estimate_amount_quantiles(
        *read_tables(spark, snapshot, "fact_sales", "dim_product")
    )


def approx_heavy_hitters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate which customers and products each account for a large share of all transactions."""
    return sketches.estimate_heavy_hitters(read_table(spark, snapshot, "fact_sales"))
