"""An audit trail of the expected load outcome for every pending line and document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.rules import rejection_reason
from tillhouse.operators.ordered import Ordering
from tillhouse.operators.skew import join_dimensions
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import (
    BIGINT,
    CSV_SOURCE,
    DOCUMENT_SOURCE,
    FACT_SALES,
    INT,
    RAW_SALES,
    REJECTED_SALES,
    SALE_KEY,
    TEXT,
    TableSpec,
    schema,
)
from tillhouse.sources.csv_files import CSV_SUFFIX, is_data_line, parse_lines
from tillhouse.sources.documents import parse_documents
from tillhouse.storage.warehouse import Warehouse

# This key sorts files before documents, matching the load order.
_RECORD_LOCATION_SCHEMA = schema(source_kind=TEXT, input_name=TEXT, line_no=INT)

RECORD_AUDIT_TRAIL = TableSpec(
    "intake",
    "record_trail",
    schema(
        _RECORD_LOCATION_SCHEMA,
        transaction_id=TEXT,
        version_no=BIGINT,
        credited_customer_id=TEXT,
        outcome=TEXT,
        rejection_reason=TEXT,
    ),
    tuple(_RECORD_LOCATION_SCHEMA.names),
    null_is_key=True,
)

_OUTCOME_SQL = """CASE WHEN version_no < versions THEN 'superseded'
    WHEN was_rejected THEN 'rejected_before'
    WHEN broken_rule IS NOT NULL THEN 'rejected'
    WHEN is_fact THEN 'already_loaded'
    WHEN credited_customer_id IS NULL THEN 'held_back'
    ELSE 'loaded' END"""


def build_audit_trail(
    warehouse: Warehouse, lines: DataFrame, documents: DataFrame
) -> DataFrame:
    """Write and return each record's expected ``outcome`` without loading any sales.

    A parseable record also gets its ``version_no`` within its transaction and the transaction's
    credited customer, taken from the raw row if one exists and otherwise from the first version.
    """
    records = materialize(_parse_source_records(lines, documents))
    parseable = records.filter("transaction_id IS NOT NULL")
    load_order = Ordering(SALE_KEY, RECORD_AUDIT_TRAIL.key)
    versions = materialize(
        load_order.scan(
            load_order.slice_large(parseable),
            running={"version_no": F.lit(1)},
            totals={"versions": F.lit(1)},
        )
    )
    transaction_status = materialize(
        _get_transaction_status(warehouse, versions.filter("version_no = 1"))
    )
    classified = (
        join_dimensions(versions, transaction_id=transaction_status)
        .withColumn("outcome", F.expr(_OUTCOME_SQL))
        .withColumn(
            "rejection_reason", F.expr("IF(outcome = 'rejected', broken_rule, NULL)")
        )
    )
    malformed = records.filter("transaction_id IS NULL").withColumn(
        "outcome", F.lit("unreadable")
    )
    audit_trail = classified.unionByName(malformed, allowMissingColumns=True)
    return warehouse.table(RECORD_AUDIT_TRAIL).replace(audit_trail)


def _parse_source_records(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Parse and union both sources. Malformed records get a null ``transaction_id``."""
    data_lines = lines.filter(is_data_line() & F.col("object_key").endswith(CSV_SUFFIX))
    common_cols = (
        F.expr("IF(problem IS NULL, transaction_id, NULL) AS transaction_id"),
        "customer_id",
        rejection_reason().alias("broken_rule"),
    )
    csv_records = parse_lines(data_lines).select(
        F.lit(CSV_SOURCE), "object_key", "line_no", *common_cols
    )
    document_records = parse_documents(documents).select(
        F.lit(DOCUMENT_SOURCE), "doc_id", F.lit(None), *common_cols
    )
    return csv_records.union(document_records).toDF(
        *_RECORD_LOCATION_SCHEMA.names,
        *csv_records.columns[len(_RECORD_LOCATION_SCHEMA) :],
    )


def _get_transaction_status(
    warehouse: Warehouse, first_versions: DataFrame
) -> DataFrame:
    """Return each transaction's credited customer and whether it was already rejected or loaded."""
    transactions = first_versions.select(*SALE_KEY, "customer_id")
    for spec, status_sql in (
        (RAW_SALES, "struct(customer_id) AS raw"),
        (REJECTED_SALES, "true AS was_rejected"),
        (FACT_SALES, "true AS is_fact"),
    ):
        existing = (
            warehouse.table(spec)
            .candidates(first_versions)
            .selectExpr(*SALE_KEY, status_sql)
        )
        transactions = transactions.join(existing, list(SALE_KEY), "left")
    credited_customer_sql = (
        "IF(raw IS NULL, customer_id, raw.customer_id) AS credited_customer_id"
    )
    return transactions.selectExpr(
        *SALE_KEY, credited_customer_sql, "was_rejected", "is_fact"
    )
