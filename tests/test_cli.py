"""Test the CLI commands in typical workflow order."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.comparison import assert_rows_equal, collect_column_values
from tests.samples import (
    CSV_HEADER,
    csv_line,
    make_delivery,
    make_document,
    write_file,
    write_parquet,
)
from tillhouse.catalog import REPORTS
from tillhouse.cli import parse_arguments, run
from tillhouse.schemas import (
    DELIVERY_SCHEMA,
    DIM_PRODUCT,
    FACT_SALES,
    SALES_PERFORMANCE,
)


@pytest.fixture
def command(warehouse, capsys):
    def run_command(name: str, *args) -> str:
        run(warehouse.spark, parse_arguments([name, warehouse.root, *map(str, args)]))
        return capsys.readouterr().out

    return run_command


def test_audits_landing_files_releases_corrections_and_checks_constraints(
    warehouse, command, tmp_path
):
    def run_report(name: str, *columns: str):
        command("report", name, "--output", tmp_path / name)
        return warehouse.spark.read.parquet(str(tmp_path / name)).select(*columns)

    lines = (csv_line("T1"), csv_line("T2", quantity=0), "junk")
    write_file(warehouse.csv_folder, "cycle_no=1/a.csv", CSV_HEADER, *lines)
    command("build")
    write_file(
        warehouse.document_folder,
        "a.json",
        make_document("T2", purchase_date="2025-11-28"),
    )
    assert_rows_equal(
        run_report("csv_file_check", "object_key", "first_bad_line"), [("a.csv", 4)]
    )
    assert_rows_equal(
        run_report("document_field_profile", "doc_count").distinct(), [(1,)]
    )
    assert_rows_equal(
        run_report("source_conflicts", "differing_columns"),
        [("quantity,purchase_date",)],
    )

    assert command("release") == "released 1 sales\n"
    command("star")
    command("marts", "--stale")
    assert collect_column_values(
        warehouse.read(SALES_PERFORMANCE), "transaction_count"
    ) == [1, 1]

    command("check")
    fact_table = warehouse.table(FACT_SALES)
    fact_table.append(
        fact_table.read().filter("transaction_id = 'T1'").replace("C1", None)
    )
    warehouse.table(DIM_PRODUCT).delete(fact_table.read())
    with pytest.raises(SystemExit) as exc_info:
        command("check")
    assert exc_info.value.code.splitlines() == [
        "fact_sales.customer_id: 1 rows break the not null constraint",
        "fact_sales.product_id: 3 rows break the foreign key constraint",
        "fact_sales.transaction_id: 2 rows break the unique constraint",
    ]


@pytest.mark.parametrize(
    "name", ["raw", "star", "marts", "release", "check", "describe"]
)
def test_command_fails_on_missing_warehouse_without_creating_it(
    warehouse, command, name
):
    with pytest.raises(SystemExit, match="no warehouse"):
        command(name)
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize(
    ("name", "shown"), [("quality", "|csv "), ("customer_profiles", "|C1 ")]
)
def test_streaming_job_consumes_feed_and_prints_results(command, tmp_path, name, shown):
    command("create")
    write_parquet(
        tmp_path / "feed" / "1.parquet", DELIVERY_SCHEMA, [make_delivery(1, "T1")]
    )
    assert shown in command("live", name, tmp_path / "feed", "--once")


def test_only_prediction_reports_accept_day_option(
    spark, command, odd_snapshot, capsys
):
    with pytest.raises(SystemExit, match="--day"):
        command("report", "revenue_trend", "--day", "2026-03-01")
    forecast_args = [
        "report",
        odd_snapshot,
        "category_demand_forecast",
        "--day",
        "2026-03-01",
    ]
    run(spark, parse_arguments(forecast_args))
    assert "2026-03-" in capsys.readouterr().out


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in REPORTS.items()
    )
