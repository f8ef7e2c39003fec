"""Test the revenue bridge on a hand-calculated example and reconcile it on generated sales."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.samples import make_fact, create_df
from tillhouse.reports.bridge import compute_monthly_bridge
from tillhouse.reports.queries import revenue_bridge
from tillhouse.schemas import DIM_PRODUCT, FACT_SALES

COLUMNS = (
    "product_id",
    "purchase_date",
    "quantity",
    "original_price",
    "purchase_amount",
)
SALES = (
    ("stays", "2025-01-31 23:59:59", 2, 10, 20),
    ("stays", "2025-02-01", 3, 12, 18),
    ("goes", "2025-01-15", 1, 5, 5),
    ("comes", "2025-02-15", 1, 7, 7),
)


def test_decomposes_revenue_change_into_effects(spark):
    rows = [make_fact(**dict(zip(COLUMNS, sale))) for sale in SALES]
    facts_df, products_df = (
        create_df(spark, spec.schema, rows) for spec in (FACT_SALES, DIM_PRODUCT)
    )
    # Volume effect: 1 extra unit at 10. Price effect: 3 units up by 2. Discount effect: 50% off 36.
    assert_rows_equal(
        compute_monthly_bridge(facts_df, products_df.distinct()),
        [(date(2025, 2, 1), "Toys", 25, 7, -5, 10, 6, -18, 25)],
    )


def test_prior_revenue_plus_effects_equals_current_revenue(spark, sample_snapshot):
    bridge_rows = collect_sorted_rows(revenue_bridge(spark, sample_snapshot))
    assert bridge_rows
    for _, _, *components, revenue in bridge_rows:
        assert sum(components) == pytest.approx(revenue, abs=1e-6)
