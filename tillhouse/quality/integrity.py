"""Key constraint, referential integrity and reconciliation checks for the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.votes import most_frequent
from tillhouse.operators.constraints import (
    count_nulls,
    find_orphan_keys,
    find_duplicate_keys,
)
from tillhouse.operators.keyed import union_all
from tillhouse.schemas import FACT_SALES, SALE_KEY

UNIQUE_KEYS = {
    "landed_sales": ("transaction_id", "delivery_id"),
    "raw_sales": ("transaction_id",),
    "rejected_sales": ("transaction_id",),
    "fact_sales": ("transaction_id",),
    "dim_customer": ("customer_id",),
    "dim_product": ("product_id",),
    "dim_payment_method": ("payment_method_id", "payment_method"),
}
FOREIGN_KEYS = {
    "customer_id": "dim_customer",
    "product_id": "dim_product",
    "payment_method": "dim_payment_method",
    "payment_method_id": "dim_payment_method",
}
REQUIRED_COLUMNS = (*SALE_KEY, *FOREIGN_KEYS)
SALES_TABLES = ("raw_sales", "fact_sales")

_RECONCILIATION_STRUCT = (
    "struct(customer_id, product_id, purchase_date, quantity, purchase_amount)"
)

Tables = Mapping[str, DataFrame]


def audit_unique_keys(tables: Tables) -> DataFrame:
    """Return duplicate ``UNIQUE_KEYS`` values in the given tables, or no rows if all are unique."""
    return union_all(
        _add_table_and_column_names(find_duplicate_keys(df, column), name, column)
        for name, df in tables.items()
        for column in UNIQUE_KEYS.get(name, ())
    )


def audit_nulls(tables: Tables) -> DataFrame:
    """Count nulls in every raw and fact column, and check that required columns have none."""
    return union_all(
        count_nulls(tables[name], REQUIRED_COLUMNS).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in SALES_TABLES
    )


def audit_foreign_keys(tables: Tables) -> DataFrame:
    """Return foreign key values in the raw and fact tables that have no matching dimension row."""
    return union_all(
        _add_table_and_column_names(
            find_orphan_keys(tables[name], column, tables[dimension]), name, column
        )
        for name in SALES_TABLES
        for column, dimension in FOREIGN_KEYS.items()
        if column in tables[name].columns
    )


def find_constraint_violations(tables: Tables) -> DataFrame:
    """Count violating ``rows`` by table, column and constraint. A valid warehouse returns no rows.

    Not-null and foreign key constraints apply only to facts, as raw rows may have null foreign
    keys or reference dimension members that are not loaded yet.
    """

    def count_violations(
        constraint: str, findings: DataFrame, count_col: str
    ) -> DataFrame:
        group_cols = (
            "table_name",
            "column_name",
            F.lit(constraint).alias("constraint"),
        )
        return findings.groupBy(*group_cols).agg(F.sum(count_col).alias("rows"))

    is_fact_table = F.col("table_name") == FACT_SALES.name
    null_violations = audit_nulls(tables).filter(is_fact_table & ~F.col("passed"))
    return union_all(
        (
            count_violations("unique", audit_unique_keys(tables), "row_count"),
            count_violations("not null", null_violations, "null_count"),
            count_violations(
                "foreign key",
                audit_foreign_keys(tables).filter(is_fact_table),
                "orphan_rows",
            ),
        )
    )


def reconcile(raw: DataFrame, rejected: DataFrame, facts: DataFrame) -> DataFrame:
    """Return transactions that are not loaded, changed since loading, or in conflicting states."""
    key = list(SALE_KEY)
    matched_facts = facts.join(
        raw.select(key).union(rejected.select(key)), key, "left_semi"
    )
    return (
        raw.selectExpr(*key, f"{_RECONCILIATION_STRUCT} AS raw")
        .join(rejected.selectExpr(*key, "true AS is_rejected"), key, "full")
        .join(
            matched_facts.selectExpr(*key, f"{_RECONCILIATION_STRUCT} AS fact"),
            key,
            "left",
        )
        .selectExpr(
            *key,
            """CASE WHEN is_rejected AND fact IS NOT NULL THEN 'loaded_and_rejected'
            WHEN raw IS NULL THEN NULL
            WHEN is_rejected THEN 'awaiting_purge'
            WHEN fact IS NULL THEN 'not_loaded'
            WHEN NOT raw <=> fact THEN 'changed' END AS finding""",
            "raw.purchase_amount AS raw_amount",
            "fact.purchase_amount AS fact_amount",
        )
        .filter("finding IS NOT NULL")
    )


def detect_attribute_drift(
    sales: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Count sales whose value differs from the dimension's, by dimension member and attribute.

    Sales are pre-aggregated by key and attributes, so a hot key contributes few rows to the join.
    """
    attributes = [name for name in dimension.columns if name != key]
    stored = dimension.select(key, F.struct(*attributes).alias("stored"))
    stack_args = ", ".join(f"'{name}', stored.{name}, {name}" for name in attributes)
    value_counts = (
        sales.groupBy(key, *attributes)
        .count()
        .join(stored, key)
        .selectExpr(
            f"{key} AS member_id",
            f"stack({len(attributes)}, {stack_args}) AS (attribute_name, stored_value, value)",
            "count",
        )
        .filter("value IS NOT NULL")
        .groupBy("attribute_name", "member_id", "stored_value", "value")
        .agg(F.sum("count").alias("compared"))
        .withColumn("differing", F.expr("IF(value <=> stored_value, 0, compared)"))
    )
    return (
        value_counts.groupBy("attribute_name", "member_id", "stored_value")
        .agg(
            F.sum("compared").alias("compared_rows"),
            F.sum("differing").alias("differing_rows"),
            most_frequent("value", "differing").alias("commonest_other"),
        )
        .filter("differing_rows > 0")
    )


def _add_table_and_column_names(
    findings: DataFrame, table: str, column: str
) -> DataFrame:
    return findings.selectExpr(
        f"'{table}' AS table_name", f"'{column}' AS column_name", "*"
    )
