"""Tests that sketch and audit sample estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal
from math import ceil

import pytest

from tests.comparison import collect_records, collect_sorted_rows, run_duckdb_query
from tillhouse.reports import queries as reports
from tillhouse.reports.sketches import (
    QUANTILE_PERCENTS,
    estimate_amount_quantiles,
    estimate_heavy_hitters,
)


@pytest.fixture(params=["sample_snapshot", "odd_snapshot"])
def snapshot(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_customer_estimates_are_within_five_percent_at_every_grain(
    spark, snapshot
):
    _, rows = run_duckdb_query(
        """SELECT ['month_category', 'month', 'category', 'all'][grouping(month, category) + 1],
            month, category, count(*), count(DISTINCT customer_id)
        FROM (
            SELECT date_trunc('month', purchase_date AT TIME ZONE 'UTC')::DATE AS month,
                product_category AS category, customer_id
            FROM fact_sales JOIN dim_product USING (product_id) WHERE purchase_date IS NOT NULL)
        GROUP BY CUBE (month, category)""",
        snapshot,
    )
    expected = {row[:4]: row[4] for row in rows}
    actual = {
        row[:4]: row[4]
        for row in collect_sorted_rows(reports.approx_unique_customers(spark, snapshot))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, snapshot):
    _, rows = run_duckdb_query(
        """SELECT product_category, list(purchase_amount ORDER BY purchase_amount)
        FROM fact_sales LEFT JOIN dim_product USING (product_id)
        WHERE purchase_amount IS NOT NULL GROUP BY ALL""",
        snapshot,
    )
    actual = collect_sorted_rows(reports.approx_amount_quantiles(spark, snapshot))
    assert len(actual) == len(rows) * len(QUANTILE_PERCENTS)
    for category, percent, count, amount in actual:
        amounts = dict(rows)[category]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = count / 1000 + 1
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance


def test_quantiles_preserve_decimal_precision_beyond_sketch_capacity(spark):
    count = 1_000_000
    min_amount = Decimal("99999999000000")
    step = Decimal("0.0007")
    facts_df = spark.range(count, numPartitions=100).selectExpr(
        "'P1' AS product_id",
        f"CAST({min_amount} + id * {step} AS decimal(18, 4)) AS purchase_amount",
    )
    products_df = spark.range(1).selectExpr(
        "'P1' AS product_id", "'Toys' AS product_category"
    )
    actual = collect_sorted_rows(
        estimate_amount_quantiles(facts_df, products_df), "quantile_pct", "amount"
    )
    assert [percent for percent, _ in actual] == list(QUANTILE_PERCENTS)
    for percent, amount in actual:
        rank, remainder = divmod(amount - min_amount, step)
        assert remainder == 0 and abs(rank - count * percent // 100) <= count // 1000


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    facts_df = spark.range(200_000, numPartitions=100).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'walk-in' WHEN id % 600 IN (1, 2, 4, 5) THEN 'regular'
            WHEN id % 600 = 7 THEN 'occasional' ELSE string(id) END AS customer_id""",
        "IF(id < 1000, 'short craze', string(id)) AS product_id",
    )
    actual = collect_records(estimate_heavy_hitters(facts_df))
    assert {row["total_transactions"] for row in actual} == {200_000}
    estimates = {
        (row["member_kind"], row["member_id"]): row["transactions"] for row in actual
    }
    expected = {
        ("customer", "walk-in"): 66_667,
        ("customer", "regular"): 1336,
        ("product", "short craze"): 1000,
    }
    assert estimates == pytest.approx(expected, abs=200)
