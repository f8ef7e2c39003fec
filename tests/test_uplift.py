"""Uplift tests on synthetic data with a known effect, confounded by demand and seasonality."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.comparison import collect_records
from tests.samples import create_df
from tillhouse.models.uplift import (
    estimate_uplift_from_sales,
    estimate_uplift_from_offers,
)
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import DIM_CUSTOMER

WEEKS = 40
# Per category: product count, mean weekly sales per product and sales multiplier when discounted.
CATEGORIES = {
    "rare": (1500, 0.2, 1.5),
    "slow": (800, 0.5, 1.5),
    "fast": (80, 8, 1.5),
    "rare and deaf": (1500, 0.2, 1),
    "fast and deaf": (80, 8, 1),
}


@pytest.fixture(scope="module")
def weeks() -> pd.DataFrame:
    rng, category_dfs = np.random.default_rng(3), []
    seasonality = 1 + 0.3 * np.sin(np.arange(WEEKS) / 4)
    for category, (product_count, rate, lift) in CATEGORIES.items():
        demand = np.outer(rng.uniform(0.8, 1.2, product_count), seasonality)
        is_discounted = rng.random(demand.shape) < 0.25 * demand**2
        extra_sales = rng.poisson(rate * demand * (lift - 1) * is_discounted)
        product_indices, week_indices = np.indices(demand.shape).reshape(2, -1)
        columns = {
            "product_id": [f"{category}{index}" for index in product_indices],
            "product_category": category,
            "week": week_indices,
            "discount_pct": 10 * is_discounted.ravel(),
            "sold": (rng.poisson(rate * demand) + extra_sales).ravel(),
            "extra": extra_sales.ravel(),
        }
        category_dfs.append(pd.DataFrame(columns))
    return pd.concat(category_dfs)


@pytest.fixture(scope="module")
def shop(spark, weeks, tmp_path_factory):
    """Return offers, sales, products and customers. Each product is offered one day per week."""
    weeks.to_parquet(
        path := tmp_path_factory.mktemp("uplift") / "weeks.parquet", index=False
    )
    offers = spark.read.parquet(str(path)).selectExpr(
        "*", f"date_add(DATE '{date(2025, 1, 6)}', int(7 * week)) AS offer_date"
    )
    sales = offers.where("sold > 0").selectExpr(
        "product_id",
        "discount_pct",
        "timestamp(offer_date || ' 12:00:00Z') AS purchase_date",
        "explode(array_repeat('C1', int(sold))) AS customer_id",
        "1 AS quantity",
        "10 - discount_pct / 10 AS purchase_amount",
        "0 AS is_black_friday",
    )
    products = materialize(offers.select("product_id", "product_category").distinct())
    offers = offers.select("product_id", "offer_date", "discount_pct")
    return offers, sales, products, create_df(spark, DIM_CUSTOMER.schema, [])


def collect_by_category(uplift_df) -> dict[str, dict]:
    return {
        row["product_category"]: row
        for row in collect_records(uplift_df.where("scope = 'category'"))
    }


def assert_recovers_true_uplift(row: dict, weeks: pd.DataFrame) -> None:
    category_weeks = weeks[weeks.product_category == row["product_category"]]
    discounted_weeks = category_weeks[category_weeks.discount_pct > 0]
    extra = discounted_weeks.extra.sum()
    sold = discounted_weeks.sold.sum()
    assert (
        abs(row["extra_transactions"] - extra)
        < 3 * row["extra_transactions_error"]
        < sold / 10
    )
    assert (
        abs(row["extra_revenue"] - (9 * extra - (sold - extra)))
        < 3 * row["extra_revenue_error"]
    )


def test_uplift_from_offers_recovers_effect_at_all_sales_rates(shop, weeks):
    offers, sales, *dimensions = shop
    sales = sales.drop("discount_pct", "is_black_friday")
    estimates = collect_by_category(
        estimate_uplift_from_offers(offers, sales, *dimensions)
    )
    for category in CATEGORIES:
        assert_recovers_true_uplift(estimates[category], weeks)


def test_uplift_from_sales_recovers_effect_for_fast_sellers_and_is_null_otherwise(
    shop, weeks
):
    estimates = collect_by_category(estimate_uplift_from_sales(*shop[1:]))
    for category, row in estimates.items():
        if category.startswith("fast"):
            assert_recovers_true_uplift(row, weeks)
        else:
            assert (row["extra_transactions"], row["covered_share"]) == (None, 0)
    assert estimates.keys() == CATEGORIES.keys()


def test_transaction_uplift_is_null_when_discounts_are_randomized_per_sale(shop):
    _, sales, *dimensions = shop
    randomized_df = sales.selectExpr(
        "* EXCEPT (discount_pct)", "int(rand(1) < 0.3) AS discount_pct"
    )
    estimates = collect_records(
        estimate_uplift_from_sales(materialize(randomized_df), *dimensions)
    )
    assert {row["extra_transactions"] for row in estimates} == {None}
