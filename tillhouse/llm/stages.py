"""Checkpoint pipeline stage outputs so that an interrupted job can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.folders import Folder
from tillhouse.runtime.scratch import scratch_scope

log = logging.getLogger(__name__)

_COMPLETION_MARKER = "_FINISHED"


def run_cached_stage(
    stage: Callable[[DataFrame], DataFrame], docs: DataFrame, cache_dir: str
) -> DataFrame:
    """Run ``stage`` on the file-backed DataFrame ``docs``, caching the output under ``cache_dir``.

    Completed output is reused while the input files' paths, sizes and modification times are
    unchanged. Each attempt writes to a new directory, so partial output is never read and nothing
    is overwritten. Changing the stage itself does not invalidate the cache: use a new ``cache_dir``.
    """
    spark = docs.sparkSession
    attempts_dir = f"{cache_dir}/{_fingerprint_input_files(docs)}"
    if marker_paths := Folder(spark, attempts_dir).matching(f"*/{_COMPLETION_MARKER}"):
        path = min(marker_paths).rpartition("/")[0]
        log.info("%s is finished already", path)
    else:
        path = f"{attempts_dir}/{uuid4().hex}"
        with scratch_scope(spark):
            stage(docs).write.parquet(path)
        Folder(spark, path).write_note(_COMPLETION_MARKER)
    return spark.read.parquet(Folder(spark, path).absolute())


def _fingerprint_input_files(docs: DataFrame) -> str:
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    file_metadata = docs.select(*(f"_metadata.{field}" for field in metadata_fields))
    (fingerprint,) = (
        file_metadata.distinct()
        .agg(F.hex(F.bit_xor(F.xxhash64(*metadata_fields))))
        .first()
    )
    return fingerprint or "empty"
