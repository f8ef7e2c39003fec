"""Category and product reports. Null categories and unknown products both group under null."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import as_double, safe_divide, total
from tillhouse.operators.keyed import left_join_null_safe
from tillhouse.operators.ordered import Ordering
from tillhouse.operators.skew import join_dimensions
from tillhouse.runtime.scratch import materialize

# Each class's exclusive upper bound on the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def rank_categories_by_popularity(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rank categories by transaction count, and include units sold and customer reach."""
    total_customers = facts.agg(F.count_distinct("customer_id")).scalar()
    return (
        join_dimensions(facts, product_id=products)
        .groupBy("product_category")
        .agg(
            F.count("*").alias("transactions"),
            as_double(total("quantity")).alias("units"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select(
            "product_category",
            "transactions",
            "units",
            safe_divide("customers", total_customers).alias("customer_reach"),
            F.expr(
                "bigint(rank() OVER (ORDER BY transactions DESC)) AS popularity_rank"
            ),
        )
    )


def compute_category_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, share of total revenue and distinct products sold per category."""
    return (
        _aggregate_product_sales(facts)
        .join(products, "product_id", "left")
        .groupBy("product_category")
        .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("products_sold"))
        .select(
            "product_category",
            as_double("revenue").alias("revenue"),
            safe_divide("revenue", F.expr("sum(revenue) OVER ()")).alias(
                "revenue_share"
            ),
            "products_sold",
        )
    )


def get_top_products(
    facts: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each category's ``top_n`` products by revenue, with their share of its revenue.

    Spark pushes the window group limit below the shuffle, so a large category costs no more than
    a small one. Category totals come from a join instead of the window to preserve that pushdown.
    """
    sales = materialize(
        _aggregate_product_sales(facts).join(products, "product_id", "left")
    )
    by_revenue = Window.partitionBy("product_category").orderBy(
        F.desc("revenue"), "product_id"
    )
    ranked = sales.withColumn("place", F.row_number().over(by_revenue))
    top_products = ranked.filter(ranked.place <= top_n)
    category_totals = sales.groupBy("product_category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    return left_join_null_safe(
        top_products, category_totals, ["product_category"]
    ).select(
        "product_category",
        "place",
        "product_id",
        as_double("revenue").alias("revenue"),
        "transactions",
        safe_divide("revenue", "category_revenue").alias("category_share"),
    )


def assign_abc_classes(facts: DataFrame) -> DataFrame:
    """Rank products by descending revenue and assign ABC classes by cumulative revenue share."""
    ordering = Ordering((), ("minus_revenue", "product_id"))
    revenue = F.col("revenue")
    sales = _aggregate_product_sales(facts).select(
        "product_id", revenue, (-revenue).alias("minus_revenue")
    )
    ranked = ordering.scan(
        ordering.slice_all(sales),
        running={"place": F.lit(1), "so_far": revenue},
        totals={"overall": revenue},
    )
    when_clauses = " ".join(
        f"WHEN (so_far - revenue) * 100 < overall * {threshold} THEN '{abc_class}'"
        for abc_class, threshold in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "product_id",
        as_double(revenue).alias("revenue"),
        "place",
        safe_divide("so_far", "overall").alias("cumulative_share"),
        F.expr(f"CASE {when_clauses} ELSE 'C' END AS abc_class"),
    )


def _aggregate_product_sales(facts: DataFrame) -> DataFrame:
    return facts.groupBy("product_id").agg(
        total().alias("revenue"), F.count("*").alias("transactions")
    )
