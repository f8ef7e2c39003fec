"""Simple linear regression of units per sale on discount, fitted per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import as_double
from tillhouse.operators.skew import join_dimensions


def fit_discount_response(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Fit an OLS regression of ``quantity`` on ``discount_pct`` per category in a single pass."""
    units = as_double("quantity")
    discount = as_double("discount_pct")
    can_fit = _has_variance(discount)
    return (
        join_dimensions(
            facts.dropna(subset=("quantity", "discount_pct")), product_id=products
        )
        .groupBy("product_category")
        .agg(
            F.count("*").alias("transactions"),
            F.when(can_fit, F.regr_intercept(units, discount)).alias("intercept"),
            F.when(can_fit, F.regr_slope(units, discount)).alias("slope"),
            F.when(can_fit & _has_variance(units), F.regr_r2(units, discount)).alias(
                "r_squared"
            ),
        )
    )


def _has_variance(column: Column) -> Column:
    return F.min(column) < F.max(column)
