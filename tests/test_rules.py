"""Boundary value tests for the eight validation rules."""

from __future__ import annotations

from tests.comparison import assert_rows_equal
from tests.samples import create_df, make_sale
from tillhouse.functions.rules import violated_rules, rejection_reason
from tillhouse.schemas import SALE_SCHEMA

# Each case is (overrides to a valid sale of one unit at 10, rejection reason, all violated rules).
CASES = (
    ({}, None, ""),
    ({"purchase_hour": -1}, "Invalid purchase hour", "1"),
    ({"purchase_hour": 0}, None, ""),
    ({"purchase_hour": 23}, None, ""),
    ({"purchase_hour": 24}, "Invalid purchase hour", "1"),
    ({"purchase_hour": None}, None, ""),
    ({"discount_pct": "-0.0001"}, "Invalid discount percentage", "2"),
    ({"discount_pct": 100}, None, ""),
    ({"discount_pct": "100.0001"}, "Invalid discount percentage", "2"),
    ({"discount_pct": None}, "Invalid discount percentage", "2"),
    ({"quantity": 0}, "Invalid quantity", "3,6"),
    ({"quantity": None}, "Purchase amount mismatch", "6"),
    ({"original_price": 0}, "Invalid original price", "4"),
    ({"original_price": None}, None, ""),
    ({"final_price": 0, "purchase_amount": 0}, "Invalid final price", "5"),
    ({"purchase_amount": "10.01"}, None, ""),
    ({"purchase_amount": "9.99"}, None, ""),
    ({"purchase_amount": "10.0101"}, "Purchase amount mismatch", "6"),
    ({"quantity": "0.9999", "final_price": "10.011"}, None, ""),
    ({"quantity": "1.0001", "final_price": "10.009"}, "Purchase amount mismatch", "6"),
    ({"final_price": "9" * 14, "quantity": "9" * 14}, "Purchase amount mismatch", "6"),
    ({"is_weekend": "0.5"}, "Invalid weekend flag", "7"),
    ({"is_weekend": None}, "Invalid weekend flag", "7"),
    ({"is_black_friday": 2}, "Invalid black friday flag", "8"),
    ({"is_black_friday": None, "purchase_hour": 99}, "Invalid purchase hour", "1,8"),
    ({"customer_id": None, "purchase_date": None}, None, ""),
)


def test_first_violated_rule_sets_rejection_reason_using_exact_arithmetic(spark):
    sales_df = create_df(
        spark,
        SALE_SCHEMA,
        [make_sale(str(overrides), **overrides) for overrides, _, _ in CASES],
    )
    assert_rows_equal(
        sales_df.select("transaction_id", rejection_reason(), violated_rules()),
        [
            (str(overrides), reason, rule_numbers)
            for overrides, reason, rule_numbers in CASES
        ],
    )
