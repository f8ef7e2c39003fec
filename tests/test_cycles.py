"""Test two load cycles against hand-calculated results: on time, as a backlog and after crashes."""

from __future__ import annotations

from dataclasses import replace

from tests.comparison import assert_rows_equal, collect_column_values
from tests.samples import CSV_HEADER, csv_line, make_document, write_file
from tillhouse import load_incrementally
from tillhouse.schemas import (
    FACT_SALES,
    RAW_SALES,
    REJECTED_SALES,
)
from tillhouse.sources.inbox import COMPLETION_MARKER, Inbox
from tillhouse.streaming.cycles import drain_into_raw_layer

FRIDAY, SATURDAY = "2025-11-28", "2025-11-29"
BOOK = {"product_id": "P2", "product_category": "Books", "purchase_date": SATURDAY}


def mark_cycle_complete(inbox, cycle_no: int) -> None:
    for folder in (inbox.csv_folder, inbox.document_folder):
        write_file(folder, f"cycle_no={cycle_no}/{COMPLETION_MARKER}")


def deliver_first_cycle(inbox) -> None:
    write_file(
        inbox.csv_folder,
        "cycle_no=1/z.csv",
        CSV_HEADER,
        csv_line("T1", discount_pct=20, purchase_date=FRIDAY),
        csv_line(
            "T2", city="Boston", purchase_amount="10.01", payment_method="Cash", **BOOK
        ),
        csv_line("T3", customer_id="C2", city="Denver", quantity=0),
        csv_line("T4", customer_id="C3", purchase_hour=24),
        csv_line("T5", purchase_amount="10.02"),
        "not a sale",
    )
    corrections = {"quantity": 3.9, "purchase_amount": 30, "purchase_date": FRIDAY}
    attributes = {"customer_id": "C9", "city": "Denver", "product_category": "Games"}
    write_file(
        inbox.document_folder,
        "cycle_no=1/a.json",
        make_document("T3", **corrections, **attributes),
    )


def deliver_second_cycle(inbox) -> None:
    write_file(
        inbox.csv_folder,
        "cycle_no=2/a.csv",
        CSV_HEADER,
        csv_line("T1", quantity=5, purchase_amount=50),
        csv_line("T2", quantity=-1),
        csv_line("T4", customer_id="C3"),
        csv_line("T6", customer_id="C2", payment_method="Bank", **BOOK),
    )
    mark_cycle_complete(inbox, 2)


def test_document_corrects_csv_row_from_earlier_trigger_in_same_cycle(warehouse, inbox):
    write_file(
        inbox.csv_folder, "cycle_no=1/a.csv", CSV_HEADER, csv_line("T1", quantity=0)
    )
    load_incrementally(warehouse, inbox)
    write_file(inbox.document_folder, "cycle_no=1/a.json", make_document("T1"))
    load_incrementally(warehouse, inbox)
    assert warehouse.read(RAW_SALES).isEmpty()
    mark_cycle_complete(inbox, 1)
    load_incrementally(warehouse, inbox)
    assert collect_column_values(warehouse.read(FACT_SALES), "transaction_id") == ["T1"]
    assert warehouse.read(REJECTED_SALES).isEmpty()


def test_cycle_completed_mid_run_is_deferred_to_next_run(warehouse, inbox, monkeypatch):
    original_delivered_through = Inbox.delivered_through

    def complete_cycle_before_check(*args):
        write_file(inbox.document_folder, "cycle_no=1/a.json", make_document("T1"))
        mark_cycle_complete(inbox, 1)
        return original_delivered_through(*args)

    write_file(
        inbox.csv_folder, "cycle_no=1/a.csv", CSV_HEADER, csv_line("T1", quantity=0)
    )
    with monkeypatch.context() as patch:
        patch.setattr(Inbox, "delivered_through", complete_cycle_before_check)
        assert_rows_equal(
            drain_into_raw_layer(warehouse, inbox), [(0, 0, 1, 1, 0, 0, 0)]
        )
    assert_rows_equal(drain_into_raw_layer(warehouse, inbox), [(2, 0, 1, 1, 1, 0, 10)])
