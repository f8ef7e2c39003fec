"""Execution helpers for corpus operators: input preparation, worker setup and materialization."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.buffers import BATCH_BYTES, slice_batches_by_bytes
from tillhouse.runtime.scratch import make_scratch_path, scratch_scope

Batches = Iterator[pa.RecordBatch]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def map_texts(
    docs: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition's ``doc_id`` and ``text`` batches, balanced by byte size."""
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        lambda batches: func(slice_batches_by_bytes(batches, "text")), schema
    )


def prepare_workers(spark: SparkSession) -> None:
    """Add the driver's package root to the workers' ``PYTHONPATH`` and limit the Arrow batch size.

    Workers can import from that path only if they have access to it. A batch size already set in
    the session is respected. Spark's default of 64 MB would be held in memory several times: as
    text, as token ids and on both sides of the socket.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    worker_env = spark.sparkContext.environment
    package_root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if package_root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, package_root])


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def settled(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete intermediate files.

    Each step's shuffle files are deleted as soon as its table is written. The intermediate tables
    are deleted at the end.
    """

    @wraps(steps)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = make_scratch_path(spark, "rows")
        with scratch_scope(spark), _enable_shuffle_cleanup(spark):
            result = steps(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
