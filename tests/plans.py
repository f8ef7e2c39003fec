"""Inspect query plans, including plans for writes that a job's returned DataFrame does not show."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including pushed filters and read schemas."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_generated_rows(df: DataFrame) -> Counter[str]:
    """Execute ``df`` and count output rows per generator type. The plan must have no shuffle."""
    df.collect()
    counts = Counter()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Generate":
            counts[node.generator().prettyName()] += (
                node.metrics().apply("numOutputRows").value()
            )
    return counts


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the plans of all tables and intermediate results written to Parquet in the block."""
    plans: list[str] = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans
