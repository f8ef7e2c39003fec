"""Read the document collection: JSON Lines files with one loosely typed sale per line.

Each line is a document with an ``_id`` field, as exported by a document store. Under a
``format=envelope`` folder, each line is ``{"doc_id": ..., "doc_json": "..."}`` instead, which keeps
the ID readable even if the document is malformed. IDs increase in insertion order: numerically for
exported integers, and lexicographically otherwise.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.schemas import SALE_SCHEMA, TEXT, schema
from tillhouse.sources import json_cells
from tillhouse.sources.lines import scan_lines
from tillhouse.sources.records import with_sale_columns

DOCUMENT_GLOB = "*.{json,jsonl}"
ENVELOPE_FOLDER = "format=envelope"

_ENVELOPE_SCHEMA = schema(doc_id=TEXT, doc_json=TEXT)

# Pickle the decoder by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(json_cells)


def read_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents, including malformed ones, as ``doc_id`` and ``doc_json``."""
    line_col = F.col("line_text")
    exported_id = F.coalesce(
        *(F.get_json_object(line_col, path) for path in ("$._id.$oid", "$._id"))
    )
    exported_doc = F.struct(exported_id.alias("doc_id"), line_col.alias("doc_json"))
    document = F.when(
        _is_envelope(), F.from_json(line_col, _ENVELOPE_SCHEMA)
    ).otherwise(exported_doc)
    lines = scan_lines(spark, folder, DOCUMENT_GLOB).filter(line_col != "")
    return lines.select(F.inline(F.array(document)))


def decode_lines(lines: DataFrame, line_col: Column) -> DataFrame:
    """Decode ``line_col``, adding ``doc_id``, its numeric form ``doc_no`` and ``doc_cells``.

    Each document is parsed once to extract both its ID and its fields.
    """
    doc_json = F.when(_is_envelope(), F.col("envelope.doc_json")).otherwise(line_col)
    exported_id = F.when(~_is_envelope(), F.get("decoded", len(SALE_SCHEMA)))
    doc_columns = {
        "doc_id": F.coalesce("envelope.doc_id", exported_id),
        "doc_no": F.when(exported_id.rlike(r"^-?\d{1,19}\z"), exported_id).try_cast(
            "bigint"
        ),
        "doc_cells": F.slice("decoded", 1, len(SALE_SCHEMA)),
    }
    return (
        lines.withColumn(
            "envelope", F.from_json(F.when(_is_envelope(), line_col), _ENVELOPE_SCHEMA)
        )
        .withColumn(
            "decoded", F.arrow_udf(json_cells.cells_and_id, ArrayType(TEXT))(doc_json)
        )
        .withColumns(doc_columns)
        .drop("envelope", "decoded")
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse ``doc_json`` from any connector, adding the 18 sale columns and ``problem``."""
    raw_values = F.arrow_udf(json_cells.document_cells, ArrayType(TEXT))("doc_json")
    return with_sale_columns(documents, raw_values)


def _is_envelope() -> Column:
    return F.col("file_path").contains(f"/{ENVELOPE_FOLDER}/")
