"""Month-over-month revenue bridge with assortment, volume, list price and discount effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_month
from tillhouse.functions.measures import as_double, total


def compute_monthly_bridge(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into five additive effects.

    Products sold in only one of the two months contribute to ``gained_products`` or
    ``lost_products``. For the rest, effects are applied in order: units, mean list price, then
    paid-to-list ratio. Only sales with a date, units, a list price and an amount are included.
    """
    curr, prev = F.col("now"), F.col("before")
    volume_effect = (
        (curr.units - prev.units) * _list_price(prev) * _paid_to_list_ratio(prev)
    )
    price_effect = (
        curr.units * (_list_price(curr) - _list_price(prev)) * _paid_to_list_ratio(prev)
    )
    discount_effect = curr.at_list * (
        _paid_to_list_ratio(curr) - _paid_to_list_ratio(prev)
    )
    bridges = (
        _join_previous_month(_aggregate_product_months(facts))
        .join(products, "product_id", "left")
        .groupBy("sale_month", "product_category")
        .agg(
            total(prev.paid).alias("previous_revenue"),
            total(F.when(prev.isNull(), curr.paid)).alias("gained_products"),
            total(F.when(curr.isNull(), -prev.paid)).alias("lost_products"),
            total(volume_effect).alias("volume_effect"),
            total(price_effect).alias("list_price_effect"),
            total(discount_effect).alias("discount_effect"),
            total(curr.paid).alias("revenue"),
        )
    )
    # Drop the first month (no prior month) and the month after the last sale (added by the join).
    month = F.col("sale_month")
    global_window = Window.partitionBy()
    in_range = (month > F.min(month).over(global_window)) & (
        month < F.max(month).over(global_window)
    )
    return bridges.withColumn("is_inner", in_range).filter("is_inner").drop("is_inner")


def _aggregate_product_months(facts: DataFrame) -> DataFrame:
    metrics = F.struct(
        as_double(F.sum("quantity")).alias("units"),
        as_double(F.sum(F.col("original_price") * F.col("quantity"))).alias("at_list"),
        as_double(F.sum("purchase_amount")).alias("paid"),
    )
    return (
        facts.dropna(subset=("purchase_date", "purchase_amount"))
        .filter("quantity > 0 AND original_price > 0")
        .groupBy("product_id", utc_month().alias("sale_month"))
        .agg(metrics.alias("now"))
    )


def _join_previous_month(monthly_sales: DataFrame) -> DataFrame:
    """Pair each product's monthly metrics (``now``) with the previous month's (``before``).

    Either struct is null if the product had no sales in that month.
    """
    next_month = F.add_months("sale_month", 1).alias("sale_month")
    previous_sales = monthly_sales.select(
        "product_id", next_month, F.col("now").alias("before")
    )
    return monthly_sales.join(previous_sales, ["product_id", "sale_month"], "full")


def _list_price(metrics: Column) -> Column:
    return metrics.at_list / metrics.units


def _paid_to_list_ratio(metrics: Column) -> Column:
    return metrics.paid / metrics.at_list
