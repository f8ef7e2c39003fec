"""Tests for the raw layer and star schema batch loads: writes, reruns and interruptions."""

from __future__ import annotations

from tests.comparison import collect_sorted_rows, collect_column_values
from tests.samples import CSV_HEADER, csv_line, make_document, create_df, write_file
from tillhouse import build_warehouse
from tillhouse.schemas import (
    FACT_SALES,
    MART_TABLES,
    RAW_SALES,
    WAREHOUSE_TABLES,
)


def append_rows(warehouse, spec, *rows):
    warehouse.table(spec).append(create_df(warehouse.spark, spec.schema, rows))


def collect_tables(warehouse, specs=WAREHOUSE_TABLES) -> dict[str, list]:
    return {spec.name: collect_sorted_rows(warehouse.read(spec)) for spec in specs}


def test_build_warehouse_loads_tables_and_is_idempotent(warehouse, inbox):
    lines = (csv_line("T1"), csv_line("repaired", quantity=0), csv_line("spoiled"))
    write_file(inbox.csv_folder, "a.csv", CSV_HEADER, *lines)
    write_file(
        inbox.document_folder,
        "a.json",
        make_document("repaired", _id="1", quantity=2, purchase_amount=20),
        make_document("spoiled", _id="3", is_weekend=2),
        make_document("spoiled", _id="2"),
    )
    build_warehouse(warehouse, inbox)
    first_run_tables = collect_tables(warehouse)
    assert [row[0] for row in first_run_tables["fact_sales"]] == ["T1", "repaired"]
    assert [row[0] for row in first_run_tables["rejected_sales"]] == ["spoiled"]
    for mart in MART_TABLES:
        assert collect_column_values(warehouse.read(mart), "total_amount") == [30]

    build_warehouse(warehouse, inbox)
    assert collect_tables(warehouse) == first_run_tables
