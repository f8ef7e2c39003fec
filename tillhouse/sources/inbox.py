"""Read the CSV and document drop folders as one batch or stream and parse them into sale records.

Files must arrive atomically, by rename or object store upload, and never change. Files of one
load cycle may be grouped in a ``cycle_no=N`` subfolder. A cycle is complete for a source once its
folder contains an empty ``COMPLETE`` marker file, or once the source has a later cycle's folder.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.keyed import union_all
from tillhouse.runtime.folders import Folder
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import (
    BIGINT,
    CSV_SOURCE,
    CYCLE_SECONDS,
    DELIVERY_SCHEMA,
    DOCUMENT_SOURCE,
    INT,
    SALE_SCHEMA,
    TEXT,
    TIMESTAMP,
    schema,
)
from tillhouse.sources.csv_files import CSV_GLOB, split_fields
from tillhouse.sources.documents import DOCUMENT_GLOB, decode_lines
from tillhouse.sources.lines import list_files, number_lines, scan_lines
from tillhouse.sources.records import with_sale_columns

COMPLETION_MARKER = "COMPLETE"

PARSED_LINE_SCHEMA = schema(
    schema(
        source_kind=TEXT,
        file_path=TEXT,
        object_key=TEXT,
        cycle_no=INT,
        landed_at=TIMESTAMP,
    ),
    schema(line_no=BIGINT, doc_id=TEXT, doc_no=BIGINT, problem=TEXT, line_text=TEXT),
    SALE_SCHEMA,
)

# CSV records sort before documents, so a document can correct a CSV record in the same load.
ARRIVAL_ORDER = (
    f"source_kind = '{DOCUMENT_SOURCE}'",
    "doc_no",
    "doc_id",
    "object_key",
    "cycle_no",
    "line_no",
)


@dataclass(frozen=True)
class Inbox:
    """A job's input folders; at least one is required.

    If ``archive_folder`` is set, loaded files are moved there to keep the drop folders small.
    ``escaped_names`` indicates that the uploader percent-encodes file names.
    """

    csv_folder: str | None = None
    document_folder: str | None = None
    archive_folder: str | None = None
    escaped_names: bool = False

    def __post_init__(self) -> None:
        if not (self.csv_folder or self.document_folder):
            raise ValueError("an inbox needs a CSV folder, a document folder or both")

    @property
    def sources(self) -> list[tuple[str, str, str]]:
        """The kind, folder and glob pattern of each configured source."""
        candidates = (
            (CSV_SOURCE, self.csv_folder, CSV_GLOB),
            (DOCUMENT_SOURCE, self.document_folder, DOCUMENT_GLOB),
        )
        return [
            (kind, folder, pattern) for kind, folder, pattern in candidates if folder
        ]

    def scan(self, spark: SparkSession, *, as_stream: bool = False) -> DataFrame:
        """Union all sources' lines, adding ``source_kind``. A stream may start before any input."""
        if as_stream:
            for _, folder, _ in self.sources:
                Folder(spark, folder).create()
        return union_all(
            # Include completion markers so that a marker alone still triggers a micro-batch.
            scan_lines(
                spark, folder, f"{{{pattern},{COMPLETION_MARKER}}}", as_stream=as_stream
            )
            .filter(~_is_completion_marker())
            .withColumn("source_kind", F.lit(kind))
            for kind, folder, pattern in self.sources
        )

    def files(self, spark: SparkSession) -> DataFrame:
        """List the current input files that are larger than a byte order mark."""
        listings = (
            list_files(spark, folder, pattern) for _, folder, pattern in self.sources
        )
        return union_all(listings).filter("file_size > 3")

    def holdings(self, spark: SparkSession) -> tuple[Column, Column]:
        """Return scalar subqueries counting the CSV folder's files (of any type) and documents."""
        files = documents = spark.range(0)
        if self.csv_folder:
            files = list_files(spark, self.csv_folder).filter(~_is_completion_marker())
        if self.document_folder:
            lines = scan_lines(spark, self.document_folder, DOCUMENT_GLOB)
            documents = lines.filter("line_text <> ''")
        return files.agg(F.count("*")).scalar(), documents.agg(F.count("*")).scalar()

    def delivered_through(self, spark: SparkSession) -> float:
        """Return the latest cycle that is complete for all sources, or ``-inf`` if none is."""

        def get_last_complete_cycle(folder: Folder) -> float:
            matches = (
                re.fullmatch(r"cycle_no=(-?\d+)", name) for name in folder.names()
            )
            last_cycle, name = max(
                ((int(m[1]), m[0]) for m in matches if m), default=(-inf, ".")
            )
            return (
                last_cycle
                if folder.has(f"{name}/{COMPLETION_MARKER}")
                else last_cycle - 1
            )

        return min(
            get_last_complete_cycle(Folder(spark, folder))
            for _, folder, _ in self.sources
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse each scanned line, adding ``doc_id``, the 18 sale columns and ``problem``.

        Only malformed lines keep their ``line_text``.
        """
        line_col = F.col("line_text")
        is_csv = F.col("source_kind") == CSV_SOURCE
        raw_values = split_fields("line_text")
        if self.document_folder:
            lines = decode_lines(lines, F.when(~is_csv, line_col))
            raw_values = F.when(is_csv, raw_values).otherwise(F.col("doc_cells"))
        else:
            lines = lines.selectExpr(
                "*", "string(NULL) AS doc_id", "bigint(NULL) AS doc_no"
            )
        parsed_df = with_sale_columns(lines, raw_values).drop("doc_cells")
        return parsed_df.withColumn(
            "line_text", F.when(parsed_df.problem.isNotNull(), line_col)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read, parse and number all lines currently in the input folders."""
        return number_lines(
            self.scan(spark), self.parse, escaped_names=self.escaped_names
        )

    def deliveries(self, spark: SparkSession) -> DataFrame:
        """Return the well-formed records as deliveries, with IDs increasing in arrival order.

        A file outside a cycle folder is assigned to the ten-minute window in which it was written.
        """
        default_cycle = F.floor(F.unix_seconds("landed_at") / CYCLE_SECONDS).cast("int")
        return materialize(
            get_well_formed_records(self.read(spark))
            .withColumn("cycle_no", F.coalesce("cycle_no", default_cycle))
            .orderBy("cycle_no", *map(F.expr, ARRIVAL_ORDER), "file_path")
            .withColumn("delivery_id", F.monotonically_increasing_id())
            .select(DELIVERY_SCHEMA.names)
        )


def is_record() -> Column:
    """Return a predicate that excludes empty lines and CSV headers, but not malformed records."""
    return F.expr(
        f"NOT (line_text <=> '' OR source_kind = '{CSV_SOURCE}' AND line_no = 1)"
    )


def get_well_formed_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("problem IS NULL").filter(is_record())


def get_malformed_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("problem IS NOT NULL").filter(is_record())


def _is_completion_marker() -> Column:
    return F.col("file_path").endswith(f"/{COMPLETION_MARKER}")
