"""Parse incoming CSV lines and export tables as chunked CSV files.

Input files have one record per line and are parsed strictly. Spark's CSV reader repairs stray
quotes, skips blank lines and has no line numbers, so it could neither reject nor locate bad lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.schemas import SALE_SCHEMA, TIMESTAMP
from tillhouse.sources.records import with_sale_columns

CSV_SUFFIX = ".csv"
CSV_GLOB = f"*{CSV_SUFFIX}"
RECORDS_PER_FILE = 2_000

# A field is either double-quoted, with embedded quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching iterative, so a long field cannot overflow the stack.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

_EXPORT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def split_fields(line_col: str) -> Column:
    """Split a CSV line into an array of unquoted fields; null if the quoting is malformed."""
    return F.expr(rf"""CASE
        WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',')
        WHEN {line_col} RLIKE r'^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z' THEN transform(
            regexp_extract_all({line_col} || ',', r'({_FIELD_PATTERN}),'),
            cell -> IF(
                startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell))
        END""")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding the 18 sale columns (mapped by position) and ``problem``."""
    return with_sale_columns(lines, split_fields("line_text"))


def is_data_line() -> Column:
    """Return a predicate for numbered lines that are neither the header nor empty."""
    return F.expr("line_no <> 1 AND line_text <> ''")


def export_chunks(
    df: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write ``df`` to a new folder as CSV files, each with a header.

    Each task splits its own partition into files, which avoids a shuffle but may leave one smaller
    file per task. Timestamps are written in UTC, with fractional seconds only when nonzero.
    """
    if records_per_file < 1:
        raise ValueError("records_per_file must be at least 1")
    utc_columns = {
        field.name: F.expr(
            "string(timestampadd("
            f"MICROSECOND, unix_micros({field.name}), TIMESTAMP_NTZ '1970-01-01')) || 'Z'"
        )
        for field in df.schema
        if field.dataType == TIMESTAMP
    }
    writer = df.withColumns(utc_columns).write
    writer.options(**_EXPORT_OPTIONS, maxRecordsPerFile=records_per_file).csv(folder)


def read_chunks(
    spark: SparkSession, folder: str, schema: StructType = SALE_SCHEMA
) -> DataFrame:
    """Read a CSV export, adding ``file_name`` and the per-file row count ``file_rows``."""
    records = (
        spark.read.schema(schema)
        .options(**_EXPORT_OPTIONS, multiLine=True, pathGlobFilter=CSV_GLOB)
        .csv(folder)
        .select("*", "_metadata.file_name")
    )
    return records.withColumn(
        "file_rows", F.count("*").over(Window.partitionBy("file_name"))
    )
