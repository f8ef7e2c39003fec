"""Forecast daily transactions per category with weekday seasonality and campaign uplift."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import campaign_day, select_dated_sales
from tillhouse.functions.measures import safe_divide, total
from tillhouse.operators.keyed import left_join_null_safe
from tillhouse.operators.skew import join_dimensions
from tillhouse.runtime.scratch import materialize

RECENT_DAYS = 28
# Day offsets from the campaign day (Monday to Monday) for which demand is modelled separately.
CAMPAIGN_OFFSETS = (-4, 3)


def forecast_demand(
    facts: DataFrame, products: DataFrame, cutoff_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return the ``forecast``, flat ``baseline`` and ``actual`` count per category and future day.

    The forecast is the category's recent demand level times a daily factor. Factors are pooled
    across categories, since small categories have too few sales to estimate their own.
    Facts after ``cutoff_date`` are only used to populate ``actual``.
    """
    daily_sales = materialize(
        join_dimensions(select_dated_sales(facts), product_id=products)
        .groupBy("product_category", "sale_date")
        .agg(F.count("*").alias("sales"))
    )
    history = daily_sales.filter(F.col("sale_date") <= cutoff_date)
    is_recent = F.col("sale_date").between(
        cutoff_date - timedelta(days=RECENT_DAYS - 1), cutoff_date
    )
    end_date = cutoff_date + timedelta(days=horizon_days)
    forecast_dates = F.sequence(F.lit(cutoff_date + timedelta(days=1)), F.lit(end_date))

    factors = _compute_day_factors(_build_calendar(history, cutoff_date, end_date))
    recent_factor_sum = F.sum(F.when(is_recent, F.col("factor"))).over(
        Window.partitionBy()
    )
    weights = factors.select(
        "sale_date", safe_divide("factor", recent_factor_sum).alias("weight")
    )
    forecast_grid = (
        history.groupBy("product_category")
        .agg(total(F.when(is_recent, F.col("sales"))).alias("recent_sales"))
        .withColumn("sale_date", F.explode(forecast_dates))
        .join(weights, "sale_date")
    )
    return left_join_null_safe(
        forecast_grid, daily_sales, ["product_category", "sale_date"]
    ).selectExpr(
        "product_category",
        "sale_date",
        "nvl(sales, 0) AS actual",
        f"recent_sales / {RECENT_DAYS} AS baseline",
        "nvl(recent_sales * weight, baseline) AS forecast",
    )


def _build_calendar(history: DataFrame, cutoff_date: date, end_date: date) -> DataFrame:
    """Build a date spine from the first sale to ``end_date``, with ``sales`` up to ``cutoff_date``.

    ``offset`` is the number of days from the campaign day, or null outside the campaign window.
    """
    daily_totals = history.groupBy("sale_date").agg(F.sum("sales").alias("sales"))
    sale_date = F.col("sale_date")
    offset = F.datediff(sale_date, campaign_day(sale_date))
    return (
        history.select(
            F.explode(F.sequence(F.min(sale_date), F.lit(end_date))).alias("sale_date")
        )
        .join(daily_totals, "sale_date", "left")
        .select(
            sale_date,
            F.when(sale_date <= cutoff_date, F.coalesce("sales", F.lit(0))).alias(
                "sales"
            ),
            F.when(offset.between(*CAMPAIGN_OFFSETS), offset).alias("offset"),
        )
    )


def _compute_day_factors(calendar: DataFrame) -> DataFrame:
    """Compute each day's relative demand as ``factor``.

    Regular days use their weekday mean. Days in the campaign window multiply that mean by the
    uplift observed at the same offset in past campaigns, relative to the weeks preceding them.
    """
    weekday_window = Window.partitionBy(F.weekday("sale_date"))
    trailing_window = Window.orderBy("sale_date").rowsBetween(-RECENT_DAYS - 7, 0)
    offset_window = Window.partitionBy("offset")
    sales = F.col("sales")
    weekday_mean = F.col("usual")
    expected = F.col("expected")
    is_regular_day = F.col("offset").isNull() & sales.isNotNull()
    level = safe_divide(
        *(
            F.sum(F.when(is_regular_day, col)).over(trailing_window)
            for col in (sales, weekday_mean)
        )
    )
    observed = F.when(expected.isNotNull(), sales)
    uplift = safe_divide(
        F.sum(observed).over(offset_window), F.sum(expected).over(offset_window)
    )
    return (
        calendar.withColumn(
            "usual", F.avg(F.when(is_regular_day, sales)).over(weekday_window)
        )
        .withColumn(
            "expected",
            F.when(sales.isNotNull() & ~is_regular_day, weekday_mean * level),
        )
        .select(
            "sale_date", (weekday_mean * F.coalesce(uplift, F.lit(1))).alias("factor")
        )
    )
