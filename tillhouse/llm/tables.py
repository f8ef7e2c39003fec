"""Readers for the tables in a corpus directory, each stored as ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.folders import Folder

_MIN_TASK_BYTES = 1 << 20
_SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table.

    A small table with few files is repartitioned, since text processing is expensive per byte.
    """
    docs = read_table(spark, corpus_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (num_files := len(docs.inputFiles())) < parallelism:
        size_bytes = Folder(spark, f"{corpus_dir}/documents.parquet").size()
        if size_bytes <= _SMALL_TABLE_BYTES and num_files < (
            num_partitions := min(parallelism, size_bytes // _MIN_TASK_BYTES)
        ):
            return docs.repartition(num_partitions, "doc_id").sortWithinPartitions(
                "doc_id"
            )
    return docs
