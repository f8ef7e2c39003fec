"""Query entry point for running the CSV export against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.scratch import make_scratch_path
from tillhouse.sources.csv_files import export_chunks, read_chunks
from tillhouse.storage.snapshot import read_table


def chunked_csv_export(spark: SparkSession, snapshot: str) -> DataFrame:
    """Export ``raw_sales`` to CSV files of at most 2,000 records each and read them back."""
    export_path = make_scratch_path(spark, "export")
    export_chunks(read_table(spark, snapshot, "raw_sales"), export_path)
    return read_chunks(spark, export_path)
