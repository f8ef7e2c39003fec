"""Tests for full and incremental (per-day) mart refreshes."""

from __future__ import annotations

from datetime import date, timedelta

from tests.comparison import collect_column_values
from tests.samples import make_fact, create_df, create_df_from_tuples, write_parquet
from tillhouse.functions.dates import filter_by_days
from tillhouse.schemas import (
    FACT_SALES,
    RAW_SALES,
)


def create_facts_df(spark, *rows):
    return create_df(spark, FACT_SALES.schema, rows)


def create_products_df(spark, **categories):
    return create_df_from_tuples(
        spark, "product_id string, product_category string", categories.items()
    )


def test_filters_many_non_contiguous_days_exactly_with_predicate_pushdown(
    spark, tmp_path, capsys
):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(200)]
    times = ("00:00:00", "23:59:59.999999")
    rows = [
        make_fact(str(day), purchase_date=f"{day} {time}")
        for day in days
        for time in times
    ]
    write_parquet(tmp_path / "facts.parquet", FACT_SALES.schema, rows)
    filtered_df = filter_by_days(spark.read.parquet(str(tmp_path)), days[::3])
    assert collect_column_values(filtered_df, "transaction_id") == sorted(
        2 * [str(day) for day in days[::3]]
    )
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(purchase_date" in capsys.readouterr().out
