"""Streaming sources that read typed rows from Parquet directories.

The streaming jobs accept any streaming DataFrame with these schemas, regardless of its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import DELIVERY_SCHEMA, FACT_SALES
from tillhouse.sources.lines import FILE_SOURCE_OPTIONS


def delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(folder)
    )


def fact_stream(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.readStream.schema(FACT_SALES.schema)
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(folder)
    )
