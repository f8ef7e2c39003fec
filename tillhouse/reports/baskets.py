"""Market basket analysis. A basket is all of one customer's purchases on one UTC day."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import select_dated_sales
from tillhouse.functions.measures import safe_divide
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.skew import join_dimensions
from tillhouse.runtime.scratch import materialize


def find_product_pairs(facts: DataFrame, min_customers: int = 3) -> DataFrame:
    """Find product pairs that at least ``min_customers`` customers each bought in one basket.

    Each confidence is the pair's customer count divided by the number of buyers of that product.
    """
    purchases = select_dated_sales(facts).selectExpr(
        "customer_id AS owner", "sale_date AS occasion", "product_id AS item"
    )
    return find_frequent_pairs(purchases, min_customers).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "owners AS customers",
        "owners / owners_a AS confidence_a",
        "owners / owners_b AS confidence_b",
    )


def find_category_itemsets(
    facts: DataFrame, products: DataFrame, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find the category itemsets that occur in at least ``min_support`` of all baskets."""
    categorized_products = products.filter("product_category IS NOT NULL")
    baskets = materialize(
        join_dimensions(
            select_dated_sales(facts), "inner", product_id=categorized_products
        )
        .groupBy("customer_id", "sale_date")
        .agg(F.collect_set("product_category").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    if basket_count:
        # Subtract 0.5 from the minimum count so that floating-point error can't shift the cutoff.
        threshold = (ceil(min_support * basket_count) - 0.5) / basket_count
        itemsets = FPGrowth(minSupport=threshold).fit(baskets).freqItemsets
    else:
        itemsets = baskets.selectExpr("items", "0L AS freq")
    return itemsets.select(
        F.sort_array("items").alias("categories"),
        F.array_size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        safe_divide("freq", F.lit(basket_count)).alias("support"),
    )
