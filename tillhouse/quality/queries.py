"""Entry points that run each data quality audit against a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import (
    corrections,
    deliveries,
    document_fields,
    identities,
    inputs,
    integrity,
    trail,
)
from tillhouse.schemas import FACT_SALES, RAW_TABLES
from tillhouse.storage.snapshot import (
    has_table,
    read_table,
    read_tables,
    create_scratch_warehouse,
)
from tillhouse.storage.warehouse import Warehouse


def csv_file_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report which pending files would fail an all-or-nothing load, and on which line."""
    return inputs.check_csv_files(read_table(spark, snapshot, "csv_lines"))


def document_field_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report schema drift in the documents: observed fields and types, and missing fields."""
    return document_fields.profile_fields(read_table(spark, snapshot, "sale_documents"))


def unreadable_input_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report which fields cause parse errors in pending lines and documents, and how often."""
    tables = read_tables(spark, snapshot, "csv_lines", "sale_documents")
    return inputs.summarize_parse_errors(*tables)


def source_record_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the expected load outcome and credited customer of each pending line and document."""
    warehouse = Warehouse(spark, snapshot)
    if not warehouse.exists():
        warehouse = create_scratch_warehouse(spark, snapshot, *RAW_TABLES, FACT_SALES)
    sources = read_tables(spark, snapshot, "csv_lines", "sale_documents")
    return trail.build_audit_trail(warehouse, *sources)


def rejection_reasons(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the validation rules that each delivery violates."""
    return deliveries.find_rule_violations(read_table(spark, snapshot, "landed_sales"))


def source_conflicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find transactions that differ between the CSV and document sources."""
    return deliveries.find_source_conflicts(read_table(spark, snapshot, "landed_sales"))


def late_arrival_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report how late each cycle's sales arrive and how many mart days they affect."""
    return deliveries.summarize_late_arrivals(
        read_table(spark, snapshot, "landed_sales")
    )


def latest_per_key(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the latest delivered attributes for each customer."""
    return identities.get_latest_attributes(read_table(spark, snapshot, "landed_sales"))


def customer_attribute_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return every version of each customer's attributes with its validity period."""
    return identities.build_attribute_history(
        read_table(spark, snapshot, "landed_sales")
    )


def linked_customer_ids(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find groups of customer IDs linked by shared transactions."""
    return identities.find_linked_customers(read_table(spark, snapshot, "landed_sales"))


def check_unique(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find duplicate keys in the warehouse tables and in any deliveries."""
    table_names = [
        name for name in integrity.UNIQUE_KEYS if has_table(spark, snapshot, name)
    ]
    if not table_names:
        raise FileNotFoundError(f"there are no tables at {snapshot}")
    return integrity.audit_unique_keys(
        {name: read_table(spark, snapshot, name) for name in table_names}
    )


def check_not_null(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count nulls in every raw and fact column."""
    tables = {
        name: read_table(spark, snapshot, name) for name in integrity.SALES_TABLES
    }
    return integrity.audit_nulls(tables)


def check_foreign_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find customers, products and payment methods referenced by sales but not in the dimensions."""
    table_names = {*integrity.SALES_TABLES, *integrity.FOREIGN_KEYS.values()}
    return integrity.audit_foreign_keys(
        {name: read_table(spark, snapshot, name) for name in table_names}
    )


def raw_fact_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find transactions that are inconsistent across the raw, reject and fact tables."""
    tables = read_tables(spark, snapshot, "raw_sales", "rejected_sales", "fact_sales")
    return integrity.reconcile(*tables)


def quarantine_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize rejection reasons and the revenue recoverable by releasing corrected sales."""
    tables = read_tables(spark, snapshot, "rejected_sales", "raw_sales", "fact_sales")
    return corrections.summarize_rejections(*tables)


def restatement_impact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report how monthly revenue would change if later corrections were applied to the facts."""
    return corrections.restate_monthly_revenue(
        *read_tables(spark, snapshot, "fact_sales", "raw_sales")
    )


def dimension_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find stale attributes in the insert-only dimensions by comparing them to recent raw sales."""
    raw, customers, products = read_tables(
        spark, snapshot, "raw_sales", "dim_customer", "dim_product"
    )
    customer_drift = integrity.detect_attribute_drift(raw, customers, "customer_id")
    return customer_drift.unionByName(
        integrity.detect_attribute_drift(raw, products, "product_id")
    )
