"""Tests that reports can read a warehouse root as a snapshot, even if empty or partially loaded."""

from __future__ import annotations

import pytest

from tests.comparison import assert_rows_equal
from tests.samples import create_df, make_sale
from tillhouse.quality.queries import check_unique
from tillhouse.schemas import RAW_SALES
from tillhouse.storage.snapshot import SNAPSHOT_SCHEMAS, read_table


def test_all_tables_are_readable_and_empty_in_new_warehouse(warehouse):
    warehouse.create()
    for table_name in SNAPSHOT_SCHEMAS:
        assert read_table(warehouse.spark, warehouse.root, table_name).isEmpty()


def test_check_unique_finds_duplicate_keys_without_landing_directories(warehouse):
    warehouse.table(RAW_SALES).append(
        create_df(warehouse.spark, RAW_SALES.schema, [make_sale(), make_sale()])
    )
    assert_rows_equal(
        check_unique(warehouse.spark, warehouse.root),
        [("raw_sales", "transaction_id", "T1", 2)],
    )


def test_read_table_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "fact_sales")
