"""Test that a cached stage is reused if and only if it completed and its input is unchanged."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_column_values
from tests.llm.samples import documents
from tillhouse.llm.stages import run_cached_stage


def create_parquet_docs(spark, base_dir, texts):
    documents(spark, texts).write.mode("append").parquet(str(base_dir / "input"))
    return spark.read.parquet(str(base_dir / "input"))


def in_capitals(docs):
    return docs.withColumn("text", F.upper("text"))


@pytest.mark.parametrize("texts", [[], ["a", "b"]])
def test_stage_reruns_only_when_input_changes(spark, tmp_path, texts):
    stage = Mock(side_effect=in_capitals)
    cache_dir = str(tmp_path / "stage")
    docs = create_parquet_docs(spark, tmp_path, texts)
    expected = [text.upper() for text in texts]
    for _ in range(2):
        assert (
            collect_column_values(run_cached_stage(stage, docs, cache_dir), "text")
            == expected
        )
    assert stage.call_count == 1
    updated_docs = create_parquet_docs(spark, tmp_path, ["c"])
    assert collect_column_values(
        run_cached_stage(stage, updated_docs, cache_dir), "text"
    ) == [*expected, "C"]


def test_stage_reruns_after_failed_write(spark, tmp_path):
    docs = create_parquet_docs(spark, tmp_path, ["a", "b"])
    cache_dir = str(tmp_path / "stage")
    failing_expr = F.when(F.col("text") == "b", F.raise_error("stopped")).otherwise(
        F.col("text")
    )
    with pytest.raises(Exception, match="stopped"):
        run_cached_stage(
            lambda df: df.withColumn("text", failing_expr), docs, cache_dir
        )
    repartitioned_docs = docs.repartition(2, "doc_id").sortWithinPartitions("doc_id")
    assert collect_column_values(
        run_cached_stage(in_capitals, repartitioned_docs, cache_dir), "text"
    ) == ["A", "B"]
