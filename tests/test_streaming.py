"""Tests for the streaming jobs. Each is crashed right after a write and must recover cleanly."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date

import pytest

from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.plans import written_plans
from tests.samples import (
    CSV_HEADER,
    make_delivery,
    make_fact,
    create_df,
    parse_utc,
    write_file,
    write_parquet,
)
from tests.stops import stopped_after_writing
from tillhouse.schemas import DELIVERY_SCHEMA, DIM_PRODUCT, FACT_SALES, RAW_SALES
from tillhouse.streaming import (
    archive,
    first_deliveries,
    monitor,
    performance,
    profiles,
    restatement,
)
from tillhouse.streaming.feeds import delivery_stream, fact_stream
from tillhouse.streaming.jobs import STREAMING_JOBS

THURSDAY = date(2025, 11, 27)
FRIDAY = date(2025, 11, 28)

FIRST_BATCH = [
    make_delivery(2, "A", city="second"),
    make_delivery(1, "A", city="first"),
    make_delivery(1, "A", city="first"),
    make_delivery(3, "B", quantity=0),
    make_delivery(4, None, source_kind="document"),
]
SECOND_BATCH = [
    make_delivery(5, "A", 2, discount_pct=10, purchase_date=str(FRIDAY), city="moved"),
    make_delivery(6, "B", 2, customer_id="C2", product_id="unknown"),
    make_delivery(7, "C", 2, quantity="1.5", purchase_amount=15),
    make_delivery(8, "C", 3, is_weekend=None),
    make_delivery(3, "B", quantity=0),
]


@pytest.fixture
def run_with_crashes(warehouse, tmp_path):
    """Run a job on two batches, and crash it during the second after each of the given writes."""

    def run(
        job, *crash_points, stream=delivery_stream, schema=DELIVERY_SCHEMA, batches=None
    ):
        first_batch, second_batch = batches or (FIRST_BATCH, SECOND_BATCH)
        feed_dir = tmp_path / "feed"

        def run_job():
            job(warehouse, stream(warehouse.spark, str(feed_dir)))

        write_parquet(feed_dir / "1.parquet", schema, first_batch)
        run_job()
        write_parquet(feed_dir / "2.parquet", schema, second_batch)
        for spec, write_method in crash_points:
            with stopped_after_writing(spec, write_method):
                run_job()
        run_job()

    return run


def test_each_transaction_is_accepted_once(warehouse, run_with_crashes):
    warehouse.table(FACT_SALES).append(
        create_df(warehouse.spark, FACT_SALES.schema, [make_fact("B")])
    )
    accepted_spec = first_deliveries.ACCEPTED_SALES
    run_with_crashes(
        first_deliveries.accept_new_transactions, (accepted_spec, "append")
    )
    accepted_df = warehouse.read(accepted_spec)
    assert collect_sorted_rows(accepted_df, "transaction_id", "delivery_id") == [
        ("A", 1),
        ("C", 7),
    ]


def test_live_mart_counts_returning_customer_once(warehouse, run_with_crashes):
    warehouse.table(DIM_PRODUCT).append(
        create_df(warehouse.spark, DIM_PRODUCT.schema, [make_fact()])
    )
    run_with_crashes(
        performance.maintain_sales_performance,
        (performance.SALES_TOTALS, "replace"),
    )
    assert_rows_equal(
        performance.live_sales_performance(warehouse),
        [(THURSDAY, "Toys", 25, 12.5, 2, 1), (THURSDAY, None, 10, 10, 1, 1)],
    )


@pytest.mark.parametrize("name", ["new_transactions", "sales_performance", "discounts"])
def test_running_jobs_deduplicate_redeliveries_without_scanning_history(
    warehouse, tmp_path, name
):
    job = STREAMING_JOBS[name]
    feed_dir = tmp_path / "feed"
    write_parquet(feed_dir / "1.parquet", DELIVERY_SCHEMA, FIRST_BATCH)
    query = job.start(warehouse, str(feed_dir), "1 second")
    try:
        query.processAllAvailable()
        initial_metrics = collect_sorted_rows(job.figures(warehouse))
        with written_plans() as plans:
            write_parquet(
                tmp_path / "2.parquet", DELIVERY_SCHEMA, [make_delivery(9, "A", 2)]
            )
            (tmp_path / "2.parquet").rename(feed_dir / "2.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        initial_metrics
        and collect_sorted_rows(job.figures(warehouse)) == initial_metrics
    )
    scanned_tables = re.findall(r"Location: .*/live/(\w+)", "".join(plans))
    assert plans and set(scanned_tables) <= {"sales_totals", "discount_totals"}


def test_correction_moves_sale_to_another_group(warehouse, run_with_crashes):
    run_with_crashes(
        restatement.maintain_discount_figures,
        (restatement.DISCOUNT_TOTALS, "replace"),
    )
    assert_rows_equal(
        restatement.discount_figures(warehouse),
        [(THURSDAY, "NO_DISCOUNT", 3, 25, 2), (FRIDAY, "DISCOUNT", 1, 10, 1)],
    )


def test_version_state_uses_rocksdb_and_native_aggregation(warehouse, tmp_path):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    isolated_warehouse = replace(warehouse, spark=warehouse.spark.newSession())
    isolated_warehouse.spark.conf.unset(provider_key)
    for batch_no, delivery_id, units in [(1, 5, 1), (2, 9, 2), (3, 7, 3), (4, 9, 2)]:
        version = make_delivery(
            delivery_id, "A", quantity=units, purchase_amount=10 * units
        )
        write_parquet(
            tmp_path / "feed" / f"{batch_no}.parquet", DELIVERY_SCHEMA, [version]
        )
        query = STREAMING_JOBS["discounts"].start(
            isolated_warehouse, str(tmp_path / "feed")
        )
    assert_rows_equal(
        restatement.discount_figures(isolated_warehouse),
        [(THURSDAY, "NO_DISCOUNT", 2, 20, 1)],
    )
    (state,) = query.lastProgress.stateOperators
    assert (
        state.operatorName == "stateStoreSave"
        and "rocksdbPutCount" in state.customMetrics
    )
    assert isolated_warehouse.spark.conf.get(provider_key, None) is None


def test_quality_monitor_deduplicates_deliveries_across_batches(
    warehouse, run_with_crashes
):
    run_with_crashes(monitor.monitor_quality, (monitor.DELIVERY_QUALITY, "replace"))
    assert_rows_equal(
        monitor.quality_figures(warehouse),
        [
            (parse_utc("2025-12-01 00:00:00"), "csv", 3, 1, 1 / 3),
            (parse_utc("2025-12-01 00:00:00"), "document", 1, 0, 0),
            (parse_utc("2025-12-01 00:10:00"), "csv", 3, 0, 0),
            (parse_utc("2025-12-01 00:20:00"), "csv", 1, 1, 1),
        ],
    )


def test_profiles_are_rounded_only_after_aggregation(warehouse, run_with_crashes):
    fact_with_nulls = make_fact(
        customer_id="C2", purchase_date=None, purchase_amount=None, quantity=None
    )
    run_with_crashes(
        profiles.maintain_customer_profiles,
        (profiles.LIVE_CUSTOMER_PROFILE, "upsert"),
        stream=fact_stream,
        schema=FACT_SALES.schema,
        batches=(
            [make_fact(quantity="1.25", purchase_date=str(FRIDAY)), fact_with_nulls],
            [make_fact(quantity="1.25"), make_fact(quantity=None)],
        ),
    )
    assert_rows_equal(
        warehouse.read(profiles.LIVE_CUSTOMER_PROFILE),
        [("C1", 30, 3, 3, FRIDAY, "Thursday"), ("C2", None, 0, 1, None, None)],
    )


def test_input_arriving_before_crash_recovery_is_archived_once(warehouse, inbox):
    write_file(inbox.csv_folder, "cycle_no=1/a.csv", CSV_HEADER, "same", "same", "")
    write_file(inbox.csv_folder, "cycle_no=1/a.txt", CSV_HEADER, "ignored")
    with stopped_after_writing(archive.ARCHIVED_RECORDS, "append"):
        archive.archive_input(warehouse, inbox)
    write_file(inbox.document_folder, "cycle_no=2/a.json", "{}", "{cut off")
    for _ in range(2):
        archive.archive_input(warehouse, inbox)
    assert_rows_equal(
        archive.count_archived_records(warehouse),
        [("csv", 1, "a.csv", 2), ("document", 2, "collection", 2)],
    )
