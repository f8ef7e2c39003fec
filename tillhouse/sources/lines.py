"""Read folders of text files as numbered lines.

Results depend on the line order within a file, which Spark does not expose. This module
reconstructs it without shuffling the text or requiring a single task to read a whole file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.runtime.folders import Folder
from tillhouse.runtime.scratch import materialize

# By default a file stream ignores files more than a week older than the newest one it has seen.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

_CYCLE_PARTITION_PATTERN = r"^cycle_no=(-?\d+)/"
_SPLIT_KEY = ["file_path", "split_start"]


def scan_lines(
    spark: SparkSession, folder: str, pattern: str = "*", *, as_stream: bool = False
) -> DataFrame:
    """Read files matching ``pattern`` as ``line_text`` rows with ``file_path`` and ``landed_at``.

    Lines end with LF or CRLF. Pass the result to ``number_lines`` before filtering or shuffling.
    """
    lines = (
        (spark.readStream if as_stream else spark.read)
        .format("text")
        .schema("line string")
        .options(**FILE_SOURCE_OPTIONS, pathGlobFilter=pattern, lineSep="\n")
        .load(folder)
    )
    return lines.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_modification_time AS landed_at",
        "_metadata.file_block_start AS split_start",
        f"{Folder(spark, folder).depth()} AS folder_depth",
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS line_text",
    )


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List ``file_path``, ``file_size`` and ``cycle_no`` of non-empty files from metadata only."""
    reader = spark.read.format("binaryFile").options(
        **FILE_SOURCE_OPTIONS, pathGlobFilter=pattern
    )
    relative_path = _relative_path(F.lit(Folder(spark, folder).depth()))
    files = reader.load(folder).select("_metadata.file_path", "_metadata.file_size")
    return files.withColumn("cycle_no", _extract_cycle_no(relative_path))


def list_hidden_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List files matching ``pattern`` that Spark skips because of a leading ``_`` or ``.``."""
    root = Folder(spark, folder)
    glob_prefix = ""
    hidden_files = []
    while root.matching(f"{glob_prefix}*"):
        hidden_files += root.matching(f"{glob_prefix}[_.]{pattern}")
        glob_prefix += "*/"
    return hidden_files


def number_lines(
    raw_lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    *,
    escaped_names: bool = False,
) -> DataFrame:
    """Add ``object_key``, ``cycle_no`` and ``line_no`` to the result of ``scan_lines``.

    Lines are tagged with their position in the input partition, passed through ``parse``, which
    may add columns and drop whole files, and materialized once. A small lookup table with one row
    per file split then maps positions to line numbers.

    ``object_key`` is the path relative to the scanned folder, and ``cycle_no`` comes from an
    optional ``cycle_no=N/`` prefix. With ``escaped_names``, the key is percent-decoded, which lets
    an uploader deliver file names that Spark would otherwise not list.
    """
    lines = materialize(
        parse(raw_lines.withColumn("position", F.monotonically_increasing_id()))
    )
    splits = lines.groupBy(*_SPLIT_KEY, "folder_depth").agg(
        F.max("position").alias("last_position"), F.count("*").alias("lines")
    )
    return (
        lines.join(materialize(_add_split_metadata(splits, escaped_names)), _SPLIT_KEY)
        .withColumn("line_no", F.col("position") + F.col("shift"))
        .drop("split_start", "folder_depth", "position", "shift")
    )


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read all lines of the folder's files with ``object_key``, ``cycle_no`` and ``line_no``."""
    return number_lines(scan_lines(spark, folder, pattern))


def _add_split_metadata(splits: DataFrame, escaped_names: bool) -> DataFrame:
    """Derive each split's object key, cycle and position-to-line-number offset (``shift``)."""
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    relative_path = _relative_path(F.col("folder_depth"))
    object_key = F.regexp_replace(relative_path, _CYCLE_PARTITION_PATTERN, "")
    return splits.select(
        *_SPLIT_KEY,
        (_percent_decode(object_key) if escaped_names else object_key).alias(
            "object_key"
        ),
        _extract_cycle_no(relative_path).alias("cycle_no"),
        (last_line_no - F.col("last_position")).alias("shift"),
    )


def _relative_path(folder_depth: Column) -> Column:
    """Convert the ``file_path`` URL to a path relative to the scanned folder."""
    prefix_pattern = F.format_string("^(/[^/]+){%d}/", folder_depth)
    return _percent_decode(
        F.regexp_replace(F.parse_url("file_path", F.lit("PATH")), prefix_pattern, "")
    )


def _extract_cycle_no(relative_path: Column) -> Column:
    return F.regexp_extract(relative_path, _CYCLE_PARTITION_PATTERN, 1).try_cast("int")


def _percent_decode(text: Column) -> Column:
    """Percent-decode ``text``, preserving plus signs. Malformed input is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
