"""Dry runs of the warehouse jobs: each starts from a snapshot and returns the resulting tables.

The jobs write to a new warehouse in the shared scratch directory, and the results are read back
from there. The snapshot is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import collect_distinct_days, is_in_days
from tillhouse.operators.keyed import union_all
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import (
    CUSTOMER_PROFILE,
    DELIVERY_ORDER,
    DIM_CUSTOMER,
    DIM_PAYMENT_METHOD,
    DIM_PRODUCT,
    DISCOUNT_ANALYSIS,
    FACT_SALES,
    MART_TABLES,
    RAW_SALES,
    RAW_TABLES,
    REJECTED_SALES,
    SALE_KEY,
    SALES_PERFORMANCE,
    STAR_TABLES,
    TableSpec,
)
from tillhouse.storage.snapshot import read_table, read_tables, create_scratch_warehouse


def create_warehouse(spark: SparkSession, snapshot: str) -> DataFrame:
    """Add the missing tables to a warehouse with only raw sales and products. A rerun is a no-op."""
    warehouse = create_scratch_warehouse(spark, snapshot, RAW_SALES, DIM_PRODUCT)
    warehouse.create()
    warehouse.create()
    return warehouse.describe()


def _union_with_new_flag(existing: DataFrame, inserted: DataFrame) -> DataFrame:
    """Union a table's existing and newly loaded rows, flagging the latter with ``is_new``."""
    return existing.selectExpr("*", "false AS is_new").union(
        inserted.selectExpr("*", "true")
    )
