"""Tests comparing reports and audits with hand-calculated results on a small synthetic dataset."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.plans import get_physical_plan
from tests.samples import (
    CSV_HEADER,
    csv_line,
    make_delivery,
    make_document,
    make_fact,
    create_df,
    make_sale,
    parse_utc,
    write_snapshot,
)
from tillhouse.catalog import REPORTS
from tillhouse.reports import cube
from tillhouse.reports.baskets import find_product_pairs
from tillhouse.schemas import FACT_SALES
from tillhouse.storage.snapshot import read_tables

# Both campaign days are Fridays; 3 November 2025 is a Monday and the 27th a Thursday.
LAST_YEAR = date(2024, 11, 29)
MONDAY = date(2025, 11, 3)
THURSDAY = date(2025, 11, 27)
CAMPAIGN = date(2025, 11, 28)
NOV_2024 = date(2024, 11, 1)
NOV_2025 = date(2025, 11, 1)
REJECTED_AT = "2025-11-30 10:00:00"


def make_purchase(
    transaction_id, customer, product, day, price, quantity=1, discount=0, **overrides
) -> dict:
    final_price = price * (100 - discount) / 100
    values = {
        "customer_id": customer,
        "product_id": product,
        "purchase_date": str(day),
        "original_price": price,
        "discount_pct": discount,
        "final_price": final_price,
        "quantity": quantity,
        "purchase_amount": final_price * quantity,
        "is_black_friday": int(day in (LAST_YEAR, CAMPAIGN)),
    }
    return make_fact(transaction_id, **values | overrides)


# The amounts are 10, 28, 14, 14, 30 and 4, which add up to 100.
FACTS = [
    make_purchase("T1", "ann", "ball", LAST_YEAR, 10),
    make_purchase("T2", "ann", "ball", MONDAY, 14, quantity=2),
    make_purchase("T3", "bob", "novel", THURSDAY, 14),
    make_purchase("T4", "bob", "novel", THURSDAY, 14, is_weekend=1),
    make_purchase(
        "T5", "ann", "ball", CAMPAIGN, 20, quantity=3, discount=50, payment_method_id=2
    ),
    make_purchase("T6", "cy", "kite", CAMPAIGN, 5, final_price=4, purchase_amount=4),
]
TABLES = {
    "fact_sales": FACTS,
    "dim_customer": [
        make_sale(customer_id="ann"),
        make_sale(customer_id="bob", customer_segment="New", age_group="55+"),
        make_sale(customer_id="cy", customer_segment="New"),
    ],
    "dim_product": [
        make_sale(product_id="ball"),
        make_sale(product_id="kite"),
        make_sale(product_id="novel", product_category="Books"),
    ],
    "dim_payment_method": [
        make_fact(),
        make_fact(payment_method_id=2, payment_method="Cash"),
    ],
    "raw_sales": [
        FACTS[1],
        make_purchase("T1", "ann", "ball", MONDAY, 12, city="Rome"),
        make_purchase("R1", "ann", "ball", MONDAY, 7, city="Rome"),
        make_purchase("N1", None, "sled", MONDAY, 9),
    ],
    "rejected_sales": [
        make_sale(
            transaction_id, rejection_reason="Invalid quantity", rejected_at=REJECTED_AT
        )
        for transaction_id in ("R1", "R2", "T6")
    ],
    "landed_sales": [
        make_delivery(1, "A", purchase_date="2025-11-30"),
        make_delivery(
            2, "A", source_kind="document", customer_id="C2", purchase_date="2025-11-30"
        ),
        make_delivery(3, "B", 2, city="Rome", quantity=0),
    ],
    "csv_lines": [
        {"object_key": "a.csv", "cycle_no": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(
            (
                CSV_HEADER,
                csv_line("X", quantity=0),
                "junk",
                *map(csv_line, ("R2", "T2", "N1")),
            ),
            1,
        )
    ],
    "sale_documents": [
        {
            "doc_id": "d1",
            "cycle_no": 1,
            "doc_json": make_document("X", customer_id="C9"),
        },
        {
            "doc_id": "d2",
            "cycle_no": 1,
            "doc_json": make_document("Y", purchase_hour=24),
        },
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("shop"), TABLES)


def test_cube_counts_distinct_customers_at_every_grain(spark, shop):
    assert_rows_equal(
        REPORTS["sales_cube"](spark, shop).filter("rolled_up IN (7, 10, 15)"),
        [
            (7, NOV_2024, None, None, None, 10, 1, 1),
            (7, NOV_2025, None, None, None, 90, 5, 3),
            (10, None, "Books", None, "Card", 28, 2, 1),
            (10, None, "Toys", None, "Card", 42, 3, 2),
            (10, None, "Toys", None, "Cash", 30, 1, 1),
            (15, None, None, None, None, 100, 6, 3),
        ],
    )


def test_cube_shuffle_partitions_scale_with_fact_row_count(
    spark, tmp_path, shop, monkeypatch
):
    monkeypatch.setattr(cube, "_FACTS_PER_TASK", 2)
    num_partitions = spark.sparkContext.defaultParallelism + 11
    sales = [make_fact(f"T{index}") for index in range(2 * num_partitions)]
    fact_dfs = read_tables(
        spark, write_snapshot(tmp_path, {"fact_sales": sales}), "fact_sales"
    )
    dimension_dfs = read_tables(
        spark, shop, "dim_product", "dim_customer", "dim_payment_method"
    )
    cube_df = cube.build_sales_cube(*fact_dfs, *dimension_dfs)
    partition_counts = re.findall(
        r"hashpartitioning\(customer_id#\d+, (\d+)\)", get_physical_plan(cube_df)
    )
    assert set(partition_counts) == {str(num_partitions)}
    assert set(collect_sorted_rows(cube_df, "transactions", "unique_customers")) == {
        (2 * num_partitions, 1)
    }


def test_null_customer_id_fails_not_null_check(spark, shop):
    failed_df = REPORTS["check_not_null"](spark, shop).filter("null_count > 0")
    assert_rows_equal(failed_df, [("raw_sales", "customer_id", 4, 1, True, False)])


def test_city_change_closes_customer_version_and_opens_new_one(spark, shop):
    history_df = REPORTS["customer_attribute_history"](spark, shop).filter(
        "customer_id = 'C1'"
    )
    first_seen_at = parse_utc("2025-12-01 00:05:00")
    changed_at = parse_utc("2025-12-01 00:15:00")
    assert collect_sorted_rows(
        history_df, "version_no", "city", "valid_from", "valid_to"
    ) == [
        (1, "Austin", first_seen_at, changed_at),
        (2, "Rome", changed_at, None),
    ]


def test_product_pair_requires_same_day_purchases_by_three_customers(spark):
    baskets = {"ann": "ab", "bob": "abc", "cy": "abc", "di": "a"}
    rows = [
        make_purchase("T", customer, item, MONDAY, 1)
        for customer in baskets
        for item in baskets[customer]
    ]
    rows.append(make_purchase("T", "ann", "c", THURSDAY, 1))
    assert_rows_equal(
        find_product_pairs(create_df(spark, FACT_SALES.schema, rows)),
        [("a", "b", 3, 0.75, 1)],
    )
