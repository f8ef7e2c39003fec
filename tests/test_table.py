"""Tests for warehouse tables: upserts, deletes, idempotent writes, failures and compaction."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.plans import get_physical_plan
from tests.samples import create_df, create_df_from_tuples, make_sale, write_parquet
from tillhouse.schemas import (
    DIM_PRODUCT,
    INT,
    TEXT,
    WAREHOUSE_TABLES,
    TableSpec,
    schema,
)
from tillhouse.storage import table as storage

STOCK = TableSpec(
    "test", "stock", schema(item=TEXT, units=INT), ("item",), null_is_key=True
)


@pytest.fixture
def table(warehouse):
    return warehouse.table(STOCK)


@pytest.fixture
def stock(spark):
    return lambda *rows: create_df_from_tuples(spark, "item string, units int", rows)


def test_unwritten_table_is_empty(table):
    assert not table.exists()
    assert table.read().columns == STOCK.columns
    assert table.read().isEmpty()


def test_last_write_wins_including_null_keys(table, stock, monkeypatch):
    table.append(stock(("a", 1), ("b", 1), (None, 1)))
    table.upsert(stock(("a", 2), ("c", 2), (None, 2)))
    table.delete(stock(("b", 0), ("c", 0)))
    table.upsert(stock(("c", 3)))
    assert_rows_equal(table.read(), [("a", 2), ("c", 3), (None, 2)])
    monkeypatch.setattr(storage, "LARGE_TABLE_BYTES", 0)
    assert_rows_equal(table.candidates(stock(("b", 0), (None, 0))), [(None, 2)])


@pytest.mark.parametrize("large_from", [0, storage.LARGE_TABLE_BYTES])
def test_only_absent_keys_are_inserted(table, stock, monkeypatch, large_from):
    monkeypatch.setattr(storage, "LARGE_TABLE_BYTES", large_from)
    table.append(stock(("a", 1), ("gone", 1), (None, 1)))
    table.delete(stock(("gone", 0)))
    inserted_df = table.insert_if_absent(
        stock(("a", 2), ("A", 2), ("gone", 2), (None, 2))
    )
    assert_rows_equal(inserted_df, [("A", 2), ("gone", 2)])
    assert_rows_equal(table.read(), [("a", 1), (None, 1), ("A", 2), ("gone", 2)])


def test_writes_are_logged_with_row_counts(table, stock, caplog):
    caplog.set_level("INFO", "tillhouse")
    for _ in range(2):
        table.append(stock(("a", 1), ("b", 1)), "batch.1")
    assert caplog.messages == [
        "stock: append of 2 rows",
        "stock: 00000001-append-batch.1 was written before",
    ]


def test_read_returns_snapshot_unaffected_by_later_writes(table, stock):
    table.append(stock(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("units", snapshot_df.units + 1))
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert_rows_equal(table.read(), [("a", 2)])


def test_labelled_write_is_idempotent(table, stock):
    table.append(stock(("a", 1)), "batch.1")
    assert_rows_equal(table.append(stock(("b", 2)), "batch.1"), [("a", 1)])
    assert_rows_equal(table.read(), [("a", 1)])


def test_label_with_path_traversal_is_rejected(table, stock):
    with pytest.raises(ValueError, match="label"):
        table.append(stock(), "../elsewhere")


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, stock):
    table.replace(stock(("a", 1)))
    failing_df = (
        stock(("b", 2)).repartition(2).withColumn("units", F.raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, "batch.2")
    assert_rows_equal(table.read(), [("a", 1)])
    table.replace(stock(("b", 2)), "batch.2")
    assert_rows_equal(table.read(), [("b", 2)])


def test_uncommitted_files_are_not_read(table, stock):
    table.append(stock(("a", 1)))
    uncommitted_dir = Path(table.path, "00000002-replace-")
    write_parquet(
        uncommitted_dir / "part-0.parquet", STOCK.schema, [{"item": "half", "units": 0}]
    )
    table.append(stock(("b", 2)))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    assert table.obsolete_folders() == [str(uncommitted_dir)]


def test_external_files_are_read_in_place_and_never_modified(table, stock, tmp_path):
    source = tmp_path / "given.parquet"
    write_parquet(
        source, STOCK.schema, [{"item": "a", "units": 1}, {"item": "b", "units": 1}]
    )
    original_bytes = source.read_bytes()
    table.adopt(str(source))
    table.delete(stock(("a", 0)))
    assert_rows_equal(table.read(), [("b", 1)])
    assert source.read_bytes() == original_bytes


def test_small_changes_are_compacted_without_rewriting_base_files(
    table, stock, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_SMALL_LOADS", 3)
    base_files = table.replace(stock(("old", 0), ("gone", 0))).inputFiles()
    table.delete(stock(("gone", 0)))
    for units in range(3):
        table.upsert(stock(("a", units), (f"new{units}", units)), f"batch.{units}")
    assert len(table.obsolete_folders()) == 3
    assert set(base_files) <= set(table.read().inputFiles())
    assert table.last_label(ignoring="batch.2") == "batch.1"
    expected = [("old", 0), ("a", 2), ("new0", 0), ("new1", 1), ("new2", 2)]
    assert_rows_equal(table.read(), expected)
    table.compact()
    assert_rows_equal(table.read(), expected)


def test_batch_keys_are_pushed_down_to_large_table_scan(table, stock, monkeypatch):
    monkeypatch.setattr(storage, "LARGE_TABLE_BYTES", 0)
    table.append(stock(("a", 1), ("b", 1)))
    assert "GreaterThanOrEqual(item,b)" in get_physical_plan(
        table.candidates(stock(("b", 0)))
    )


def test_key_lookup_on_modified_large_table_uses_single_scan(table, stock, monkeypatch):
    monkeypatch.setattr(storage, "LARGE_TABLE_BYTES", 0)
    table.append(stock(("a", 1), ("b", 1), ("c", 1), ("d", 1), ("e", 1), (None, 1)))
    table.upsert(stock(("a", 2), (None, 2)))
    table.delete(stock(("b", 0), ("c", 0)))
    table.append(stock(("c", 3), ("d", 3)))
    candidates_df = table.candidates(stock(*((item, 0) for item in [*"aabcd", None])))
    assert get_physical_plan(candidates_df).count("Location:") == 1
    assert_rows_equal(
        candidates_df, [("a", 2), ("c", 3), ("d", 1), ("d", 3), (None, 2)]
    )


def test_small_appends_are_compacted_without_rewriting_older_rows(
    table, stock, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_SMALL_LOADS", 2)
    table.replace(stock(("old", 0)))
    for units in range(5):
        table.append(stock((f"new{units}", units)), f"batch.{units}")
    table.append(stock(("replayed", 0)), "batch.0")
    assert_rows_equal(
        table.read(), [("old", 0), *((f"new{units}", units) for units in range(5))]
    )
    folders = sorted({Path(file).parent.name for file in table.read().inputFiles()})
    assert [name.split("-")[1] for name in folders] == [
        "replace",
        "bundle",
        "bundle",
        "append",
    ]


def test_warehouse_create_is_idempotent(warehouse):
    warehouse.table(DIM_PRODUCT).append(
        create_df(warehouse.spark, DIM_PRODUCT.schema, [make_sale()])
    )
    warehouse.create()
    files = sorted(Path(warehouse.root).rglob("*"))
    warehouse.create()
    assert sorted(Path(warehouse.root).rglob("*")) == files
    assert (
        Path(warehouse.csv_folder).is_dir() and Path(warehouse.document_folder).is_dir()
    )
    assert dict(
        collect_sorted_rows(warehouse.describe(), "table_name", "row_count")
    ) == {spec.name: int(spec is DIM_PRODUCT) for spec in WAREHOUSE_TABLES}
    warehouse.register_views()
    assert_rows_equal(
        warehouse.spark.sql("SELECT * FROM dim_product"), [("P1", "Toys")]
    )
