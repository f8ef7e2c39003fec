"""Entry points that run each model on a snapshot directory, with defaults for the 2025 campaign."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.clusters import cluster_customers
from tillhouse.models.demand import forecast_demand
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.response import fit_discount_response
from tillhouse.models.segments import classify_segments
from tillhouse.models.uplift import (
    estimate_uplift_from_sales,
    estimate_uplift_from_offers,
)
from tillhouse.storage.snapshot import has_table, read_table, read_tables

REPEAT_PURCHASE_CUT = date(2025, 10, 1)
CAMPAIGN_MONTH = date(2025, 11, 1)
FORECAST_CUT = date(2025, 11, 2)


def customer_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group customers into six clusters by spending pattern."""
    return cluster_customers(read_table(spark, snapshot, "fact_sales"))


def segment_classifier(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict a segment for every customer with purchases, holding out 20% for evaluation."""
    return classify_segments(
        *read_tables(spark, snapshot, "fact_sales", "dim_customer")
    )


def repeat_purchase_model(
    spark: SparkSession, snapshot: str, day: date = REPEAT_PURCHASE_CUT
) -> DataFrame:
    """Return each customer's purchase probability and outcome for the 60 days after ``day``."""
    return predict_repeat_purchases(read_table(spark, snapshot, "fact_sales"), day)


def product_recommendations(
    spark: SparkSession, snapshot: str, day: date = CAMPAIGN_MONTH
) -> DataFrame:
    """Recommend the top ten products for each customer as of ``day``."""
    return recommend_products(read_table(spark, snapshot, "fact_sales"), day)


def category_demand_forecast(
    spark: SparkSession, snapshot: str, day: date = FORECAST_CUT
) -> DataFrame:
    """Forecast daily transactions per category for the four weeks after ``day``, with actuals."""
    return forecast_demand(
        *read_tables(spark, snapshot, "fact_sales", "dim_product"), day
    )


def discount_response_model(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate how units per sale change with the discount in each category."""
    return fit_discount_response(
        *read_tables(spark, snapshot, "fact_sales", "dim_product")
    )


def causal_discount_uplift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate discount uplift in transactions and revenue for stores and the web shop, if any."""
    facts, *dimensions = read_tables(
        spark, snapshot, "fact_sales", "dim_product", "dim_customer"
    )
    store_uplift = estimate_uplift_from_sales(facts, *dimensions).selectExpr(
        "'stores' AS channel", "*"
    )
    if not has_table(spark, snapshot, "offers"):
        return store_uplift
    web_uplift = estimate_uplift_from_offers(
        *read_tables(spark, snapshot, "offers", "offer_sales"), *dimensions
    )
    return store_uplift.union(web_uplift.selectExpr("'web_shop'", "*"))
