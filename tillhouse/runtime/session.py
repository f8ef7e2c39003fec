"""Spark session setup with tuned default settings."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance and memory usage, never results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split partitions skewed by hot customer and product keys, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark otherwise averages block sizes, which defeats skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The default INT96 timestamps have no statistics, so date filters could not skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-customer streaming state outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every load cycle runs the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile generated methods above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which operators use to decide how to split hot keys."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the input files fit the broadcast threshold; false if there are none."""
    threshold = _parse_byte_size(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    # Reuse the sizes from Spark's file listing; querying the file system again is slow.
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    return size_bytes <= threshold and bool(df.inputFiles())


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``10m``, ``10485760b`` or ``-1``, to bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp])?b?", size.strip().lower()).groups()
    return int(number) * 1024 ** (1 + "kmgtp".index(unit) if unit else 0)
