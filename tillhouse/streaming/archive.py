"""Archive all incoming records unmodified, for auditing and reprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.ingest import inbox_progress
from tillhouse.runtime.batches import run_micro_batches
from tillhouse.runtime.scratch import scratch_scope
from tillhouse.schemas import BIGINT, CSV_SOURCE, INT, TEXT, TableSpec, schema
from tillhouse.sources.inbox import Inbox, is_record
from tillhouse.sources.lines import number_lines
from tillhouse.storage.warehouse import Warehouse

ARCHIVED_RECORDS = TableSpec(
    "intake",
    "archived_records",
    schema(
        source_kind=TEXT, cycle_no=INT, object_key=TEXT, line_no=BIGINT, line_text=TEXT
    ),
    ("source_kind", "cycle_no", "object_key", "line_no"),
    null_is_key=True,
)


def archive_input(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Archive each inbox record exactly once, regardless of its content."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with scratch_scope(warehouse.spark):
            numbered_df = number_lines(batch_df, escaped_names=inbox.escaped_names)
            warehouse.table(ARCHIVED_RECORDS).append(
                numbered_df.filter(is_record()), label
            )

    lines_df = inbox.scan(warehouse.spark, as_stream=True)
    return run_micro_batches(
        lines_df, write_batch, inbox_progress(warehouse, inbox, "archive"), every=every
    )


def count_archived_records(warehouse: Warehouse) -> DataFrame:
    """Count archived records by cycle, per CSV file and for the document collection as a whole."""
    input_name = F.expr(
        f"IF(source_kind = '{CSV_SOURCE}', object_key, 'collection') AS input_name"
    )
    return (
        warehouse.read(ARCHIVED_RECORDS)
        .groupBy("source_kind", "cycle_no", input_name)
        .agg(F.count("*").alias("records"))
    )
