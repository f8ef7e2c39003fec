"""Pre-load validation of source files and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import CSV_SOURCE, DOCUMENT_SOURCE
from tillhouse.sources.csv_files import CSV_SUFFIX, is_data_line, parse_lines
from tillhouse.sources.documents import parse_documents


def check_csv_files(lines: DataFrame) -> DataFrame:
    """Return each file's data and malformed line counts, first malformed line and ``verdict``.

    ``lines`` has ``object_key``, ``line_no`` and ``line_text``, as returned by ``read_lines``.
    ``verdict`` is the outcome of an all-or-nothing load: 'ignored', 'empty', 'failed' or 'loadable'.
    """
    bad_line_no = F.when(
        is_data_line() & F.col("problem").isNotNull(), F.col("line_no")
    )
    file_stats = (
        parse_lines(lines)
        .withColumn("bad_line", bad_line_no)
        .groupBy("object_key")
        .agg(
            F.count_if(is_data_line()).alias("data_lines"),
            F.count("bad_line").alias("unreadable_lines"),
            F.min("bad_line").alias("first_bad_line"),
        )
    )
    return file_stats.selectExpr(
        "*",
        f"""CASE WHEN NOT endswith(object_key, '{CSV_SUFFIX}') THEN 'ignored'
            WHEN data_lines = 0 THEN 'empty'
            WHEN unreadable_lines > 0 THEN 'failed'
            ELSE 'loadable' END AS verdict""",
    )


def summarize_parse_errors(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the malformed records that a load would exclude, by source and parse error.

    ``first_input`` is the first affected file name or document ID, and ``share`` is the fraction
    of the source's records.
    """
    data_lines = lines.filter(is_data_line() & F.col("object_key").endswith(CSV_SUFFIX))
    records = (
        parse_lines(data_lines)
        .selectExpr(f"'{CSV_SOURCE}' AS source_kind", "problem", "object_key AS input")
        .union(
            parse_documents(documents).selectExpr(
                f"'{DOCUMENT_SOURCE}'", "problem", "doc_id"
            )
        )
    )
    return (
        records.groupBy("source_kind", "problem")
        .agg(F.count("*").alias("records"), F.min("input").alias("first_input"))
        .selectExpr(
            "*", "records / sum(records) OVER (PARTITION BY source_kind) AS share"
        )
        .filter("problem IS NOT NULL")
    )
