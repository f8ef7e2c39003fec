"""Sales measures. Sums use exact decimals and are cast to double only for reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISCOUNT = "DISCOUNT"
NO_DISCOUNT = "NO_DISCOUNT"


def total(column: Column | str = "purchase_amount") -> Column:
    """Return the exact sum, treating nulls as 0."""
    return F.coalesce(F.sum(column), F.lit(0))


def round_to_units(quantity: Column) -> Column:
    """Round a summed quantity to an integer, half away from zero, treating null as 0."""
    return F.round(F.coalesce(quantity, F.lit(0))).cast("bigint")


def as_double(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0 or null."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def is_discounted() -> Column:
    """Return whether the sale was discounted. A null discount is treated as no discount."""
    return F.expr("coalesce(discount_pct > 0, false)")


def discount_type() -> Column:
    return F.when(is_discounted(), DISCOUNT).otherwise(NO_DISCOUNT)


def is_campaign_sale() -> Column:
    """Return whether the sale has the Black Friday flag set, regardless of its date."""
    return F.expr("coalesce(is_black_friday = 1, false)")
