"""Intermediate results, stored in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return spark.sparkContext.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch scope, or else under the scratch root."""
    return f"{_active_scope.get() or get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a new directory that is deleted on exit.

    Long-running jobs wrap each unit of work in a scope. DataFrames materialized inside it cannot
    be read after it exits.
    """
    scope_dir = make_scratch_path(spark, "work")
    token = _active_scope.set(scope_dir)
    try:
        yield
    finally:
        _active_scope.reset(token)
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scope_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to the scratch directory as Parquet and read it back.

    This truncates the lineage, freezes partition-dependent values, and gives the optimizer
    accurate size statistics for choosing between broadcast and shuffle joins. Dictionary encoding
    is disabled because it would understate the size and nearly double the write time. The
    ``partition_by`` columns move to the end of the schema and allow partition pruning.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "rows")
    writer = df.write.option("parquet.enable.dictionary", False)
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)
