"""Snapshots: read-only folders that contain one ``<table>.parquet`` file or folder per table.

Besides the warehouse tables, a snapshot may contain captured input: ``csv_lines``,
``sale_documents`` and the parsed deliveries in ``landed_sales``. A warehouse root also serves
as a snapshot of its current state, with those three read from its drop folders. Either may
also contain the web shop's ``offers`` and ``offer_sales``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.folders import Folder
from tillhouse.runtime.scratch import make_scratch_path
from tillhouse.schemas import (
    DELIVERY_SCHEMA,
    INT,
    OFFER_SCHEMA,
    OFFER_SALE_SCHEMA,
    TABLES_BY_NAME,
    TEXT,
    TableSpec,
    schema,
)
from tillhouse.sources.documents import read_collection
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.lines import read_lines
from tillhouse.storage.warehouse import Warehouse

SNAPSHOT_SCHEMAS = {
    "csv_lines": schema(object_key=TEXT, line_no=INT, cycle_no=INT, line_text=TEXT),
    "sale_documents": schema(doc_id=TEXT, cycle_no=INT, doc_json=TEXT),
    "landed_sales": DELIVERY_SCHEMA,
    **{name: spec.schema for name, spec in TABLES_BY_NAME.items()},
}
WEB_SHOP_SCHEMAS = {"offers": OFFER_SCHEMA, "offer_sales": OFFER_SALE_SCHEMA}


def has_table(spark: SparkSession, snapshot: str, name: str) -> bool:
    if Folder(spark, snapshot).has(f"{name}.parquet"):
        return True
    if name in WEB_SHOP_SCHEMAS:
        return False
    warehouse = Warehouse(spark, snapshot)
    return (
        warehouse.exists() if name in TABLES_BY_NAME else warehouse.has_drop_folders()
    )


def read_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Read a table by name from a snapshot or warehouse."""
    if name in WEB_SHOP_SCHEMAS:
        return spark.read.schema(WEB_SHOP_SCHEMAS[name]).parquet(
            _table_path(snapshot, name)
        )
    warehouse = Warehouse(spark, snapshot)
    if Folder(spark, snapshot).has(f"{name}.parquet") or not warehouse.exists():
        return spark.read.schema(SNAPSHOT_SCHEMAS[name]).parquet(
            _table_path(snapshot, name)
        )
    if name == "csv_lines":
        return read_lines(spark, warehouse.csv_folder)
    if name == "sale_documents":
        return read_collection(spark, warehouse.document_folder)
    if name == "landed_sales":
        return Inbox(warehouse.csv_folder, warehouse.document_folder).deliveries(spark)
    return warehouse.read(TABLES_BY_NAME[name])


def read_tables(spark: SparkSession, snapshot: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, snapshot, name) for name in names]


def create_scratch_warehouse(
    spark: SparkSession, snapshot: str, *specs: TableSpec
) -> Warehouse:
    """Create a warehouse in the scratch directory, seeded with the snapshot tables in ``specs``.

    Jobs run against it exactly as against a real warehouse, without modifying the snapshot.
    """
    warehouse = Warehouse(spark, make_scratch_path(spark, "warehouse"))
    for spec in specs:
        warehouse.table(spec).adopt(_table_path(snapshot, spec.name))
    return warehouse


def _table_path(snapshot: str, name: str) -> str:
    return f"{snapshot}/{name}.parquet"
