"""Estimate the effect of discounts on how often a product sells.

Both estimators return one row per product. The effect is the sum of ``frequency_gain`` divided by
the sum of ``frequency_weight``. Multiplying it by ``exposure`` gives the incremental transactions
among the ``covered`` discounted sales. ``noise`` is the weight discarded as sampling variance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide, total
from tillhouse.operators.keyed import left_join_null_safe
from tillhouse.operators.skew import join_dimensions
from tillhouse.runtime.scratch import materialize

STRATA_COLUMNS = ["is_campaign", "customer_segment"]
# Products averaging at least this many sales per active week rarely have a week with no sales.
MIN_WEEKLY_SALES = 5
SEASONALITY_ITERATIONS = 3

_CATEGORY_WEEK_KEY = ["product_category", "week"]


def estimate_terms_from_offers(daily_offers: DataFrame) -> DataFrame:
    """Estimate the frequency terms from daily offers, including days with no sales.

    ``daily_offers`` has ``product_id``, ``product_category``, ``sale_date``, the discount flag
    ``is_on`` and the sales count ``sold``. Demand is modelled as product baseline * daily category
    seasonality * lift. The factors are fitted alternately, and the final lift is the
    Mantel-Haenszel ratio stratified by product, which remains valid for sparse sales.
    """
    daily_offers = materialize(
        daily_offers.withColumn("market", F.struct("product_category", "sale_date"))
    )
    fitted = daily_offers.withColumns({"season": F.lit(1.0), "lift": F.lit(1.0)})
    for _ in range(SEASONALITY_ITERATIONS):
        exposure = F.sum(F.expr("season * IF(is_on, lift, 1)"))
        baselines = fitted.groupBy("product_id").agg(
            safe_divide(F.sum("sold"), exposure).alias("level")
        )
        seasonality = _estimate_seasonality(
            join_dimensions(daily_offers, product_id=materialize(baselines))
        )
        fitted = join_dimensions(daily_offers, market=materialize(seasonality))
    product_totals = fitted.groupBy("product_id", "product_category").agg(
        *_sum_by_discount_status("season")
    )
    numerator, denominator = _mantel_haenszel_terms()
    return product_totals.select(
        "product_id",
        "product_category",
        (numerator - denominator).alias("frequency_gain"),
        numerator.alias("frequency_weight"),
        F.lit(0).alias("noise"),
        F.col("on_sold").alias("exposure"),
        F.col("on_sold").alias("covered"),
    )


def estimate_terms_from_sales(strata: DataFrame) -> DataFrame:
    """Estimate the frequency terms without offer data by regressing demand on discounting.

    Discounts are observed only through sales, so only products that sell almost every week are
    covered. Demand is the ratio of weekly sales to ``expected`` sales, which follow the category's
    seasonality. The regressor is the weekly ``excess`` discount share, centred within each
    product. If discounts are assigned per sale, all of its variance is ``noise``.
    """
    product_window = Window.partitionBy("product_id")
    season, excess = F.col("season"), F.col("excess")
    season_total = F.sum(season).over(product_window)
    product_weeks = _aggregate_product_weeks(strata).withColumns(
        {
            "is_covered": F.avg("sold").over(product_window) >= MIN_WEEKLY_SALES,
            "expected": season / season_total * F.sum("sold").over(product_window),
            # Round so floating-point error from centring a constant share is not read as variance.
            "centred": F.round(
                excess - F.sum(excess * season).over(product_window) / season_total, 12
            ),
            "chance": F.expr("share * (1 - share) / greatest(sold - 1, 1)"),
        }
    )
    term_exprs = {
        "frequency_gain": "centred * sold",
        "frequency_weight": "(centred * centred - chance) * expected",
        "noise": "chance * expected",
        "exposure": "share * expected",
        "covered": "share * sold",
    }
    return product_weeks.groupBy("product_id", "product_category").agg(
        *(
            F.sum(F.expr(f"IF(is_covered, {term}, 0)")).alias(name)
            for name, term in term_exprs.items()
        )
    )


def _sum_by_discount_status(baseline_column: str) -> list[Column]:
    """Build sums of ``sold`` and ``baseline_column`` (as ``base``), with and without a discount."""
    return [
        total(F.when(F.col("is_on") == discounted, F.col(column))).alias(
            f"{prefix}_{name}"
        )
        for prefix, discounted in (("on", True), ("off", False))
        for name, column in (("sold", "sold"), ("base", baseline_column))
    ]


def _mantel_haenszel_terms() -> tuple[Column, Column]:
    """Return a stratum's numerator and denominator terms of the Mantel-Haenszel lift estimate."""
    return tuple(
        F.expr(
            f"nvl(try_divide({prefix}_sold * {other_prefix}_base, on_base + off_base), 0)"
        )
        for prefix, other_prefix in (("on", "off"), ("off", "on"))
    )


def _estimate_seasonality(daily_offers: DataFrame) -> DataFrame:
    """Estimate each category's ``lift`` and daily ``season`` factor, given product baselines."""
    category_window = Window.partitionBy("market.product_category")
    lift = safe_divide(
        *(F.sum(term).over(category_window) for term in _mantel_haenszel_terms())
    )
    return (
        daily_offers.groupBy("market")
        .agg(*_sum_by_discount_status("level"))
        .withColumn("lift", F.when(lift > 0, lift).otherwise(1.0))
        .selectExpr(
            "market",
            "lift",
            "nvl(try_divide(on_sold + off_sold, on_base * lift + off_base), 0) AS season",
        )
    )


def _aggregate_product_weeks(strata: DataFrame) -> DataFrame:
    """Compute each product's weekly discount ``share`` and its ``excess`` over the category's."""
    category_baselines = (
        strata.groupBy(*_CATEGORY_WEEK_KEY, *STRATA_COLUMNS)
        .agg(F.sum("sales").alias("sales"), F.sum("on_sales").alias("on_sales"))
        .select(
            *_CATEGORY_WEEK_KEY,
            *STRATA_COLUMNS,
            safe_divide("on_sales", "sales").alias("usual_share"),
            F.sum("sales").over(Window.partitionBy(_CATEGORY_WEEK_KEY)).alias("season"),
        )
    )
    sales_count = F.sum("sales")
    expected_discounted = F.sum(F.col("usual_share") * F.col("sales"))
    return (
        left_join_null_safe(
            strata, materialize(category_baselines), _CATEGORY_WEEK_KEY + STRATA_COLUMNS
        )
        .groupBy("product_id", *_CATEGORY_WEEK_KEY, "season")
        .agg(
            sales_count.alias("sold"),
            (F.sum("on_sales") / sales_count).alias("share"),
            ((F.sum("on_sales") - expected_discounted) / sales_count).alias("excess"),
        )
    )
