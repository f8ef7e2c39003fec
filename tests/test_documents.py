"""Tests for parsing loosely typed JSON documents. The malformed inputs are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

from tests.comparison import assert_rows_equal, collect_records, collect_sorted_rows
from tests.samples import (
    CSV_HEADER,
    csv_line,
    make_document,
    create_df_from_tuples,
    parse_utc,
    write_file,
)
from tillhouse.quality.inputs import summarize_parse_errors
from tillhouse.sources.documents import parse_documents
from tillhouse.sources.records import MALFORMED

# Each case is (field name, raw JSON value, expected parsed value).
VALID_VALUES = (
    ("city", "null", "UNKNOWN"),
    ("city", '""', "UNKNOWN"),
    ("city", '"true"', "true"),
    ("city", r'" \"x\" \\ é\n"', ' "x" \\ é\n'),
    ("city", r'"\ud83d\ude00"', "\U0001f600"),
    ("customer_id", "-12", "-12"),
    ("customer_id", "1" * 45, "1" * 45),
    ("final_price", '" 2.50 "', Decimal("2.5")),
    ("final_price", '""', None),
    ("final_price", "1.00005", Decimal("1.0001")),
    ("final_price", "1.000049999999999999999", Decimal(1)),
    ("final_price", "99999999999999.9999", Decimal("99999999999999.9999")),
    ("final_price", "1.5e2", Decimal(150)),
    ("final_price", "0.0002", Decimal("0.0002")),
    ("final_price", "1e-999999999", Decimal(0)),
    ("final_price", "0.00004" + "9" * 100, Decimal(0)),
    ("quantity", "3.9", Decimal(3)),
    ("quantity", '"-3.9"', Decimal(-3)),
    ("quantity", "2.99999999999999999999", Decimal(2)),
    ("is_weekend", "0.5", Decimal(0)),
    ("purchase_hour", "23.99999", 23),
    ("purchase_date", '"2025-01-01T01:00:00+02:00"', parse_utc("2024-12-31 23:00:00")),
)
INVALID_VALUES = {
    "transaction_id": ("null", '""'),
    "city": ("1.5", "1.0", "true", "[]", '{"name": "x"}'),
    "quantity": ('"1e3"', '"abc"', "true", "[1]", "1e30", "1e999999999", '"1.x"'),
    "purchase_hour": ("null", "3000000000"),
    "purchase_date": ("20250101", '"2025-13-01"'),
}
MALFORMED_DOCUMENTS = (
    "",
    "null",
    '"text"',
    f"[{make_document()}]",
    make_document()[:-1],
    make_document() + "}",
    f"{make_document()},{make_document()}",
    make_document().replace('"', "'"),
    make_document()[:-1] + ', "extra": NaN}',
    make_document()[:-1] + r', "city": "\ud83d"}',
    '{"extra":' + "[" * 100_000,
)


def make_document_with_value(field_name: str, raw_value: str) -> str:
    """Return a valid document with a duplicate key appended to override the field's value."""
    return f'{make_document()[:-1]}, "{field_name}": {raw_value}}}'


def create_documents_df(spark, documents):
    rows = ((f"d{index:03d}", document) for index, document in enumerate(documents))
    return create_df_from_tuples(spark, "doc_id string, doc_json string", rows)


def test_parses_valid_values_exactly(spark):
    documents = [
        make_document_with_value(field, raw_value)
        for field, raw_value, _ in VALID_VALUES
    ]
    records = collect_records(parse_documents(create_documents_df(spark, documents)))
    for record, (field, raw_value, expected) in zip(records, VALID_VALUES, strict=True):
        assert (record["problem"], record[field]) == (None, expected), raw_value


def test_matches_only_top_level_fields_case_sensitively(spark):
    document = json.dumps(
        {
            "purchase_hour": 1,
            "City": "Paris",
            "note": "cut in the middle of a pair \ud83d",
            "extra": {"city": "Rome", "quantity": [5]},
            "purchase_date": "2025-01-01",
            "transaction_id": "T1",
        }
    )
    parsed_df = parse_documents(create_documents_df(spark, [document]))
    assert collect_sorted_rows(parsed_df, "problem", "city", "quantity") == [
        (None, "UNKNOWN", None)
    ]


def test_reports_parse_error_for_each_invalid_document(spark):
    cases = [
        (make_document_with_value(field, raw_value), f"bad {field}")
        for field, raw_values in INVALID_VALUES.items()
        for raw_value in raw_values
    ] + [(document, MALFORMED) for document in MALFORMED_DOCUMENTS]
    records = collect_records(
        parse_documents(create_documents_df(spark, [document for document, _ in cases]))
    )
    assert [(record["doc_json"], record["problem"]) for record in records] == cases


def test_delivery_ids_are_ordered_by_cycle_then_csv_line_then_document_id(spark, inbox):
    write_file(inbox.csv_folder, "no cycle.csv", CSV_HEADER, csv_line("6"))
    write_file(inbox.csv_folder, "cycle_no=10/a.csv", CSV_HEADER, csv_line("5"), "junk")
    write_file(
        inbox.csv_folder, "cycle_no=9/z.csv", CSV_HEADER, csv_line("1"), csv_line("2")
    )
    documents = (make_document("4", _id="b"), make_document("3", _id="a"))
    write_file(inbox.document_folder, "cycle_no=9/a.json", *documents)
    deliveries = collect_sorted_rows(
        inbox.deliveries(spark), "delivery_id", "transaction_id"
    )
    assert list(dict(deliveries).values()) == list("123456")


def test_counts_parse_errors_by_source_and_error_type(spark):
    bad_line = csv_line(quantity="x")
    files = {
        "b.csv": (csv_line(), bad_line, "", "junk"),
        "a.csv": (bad_line,),
        "c.txt": ("junk",),
    }
    lines_df = create_df_from_tuples(
        spark,
        "object_key string, line_no int, line_text string",
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate((CSV_HEADER, *lines), 1)
        ],
    )
    assert_rows_equal(
        summarize_parse_errors(
            lines_df, create_documents_df(spark, [make_document(), "{"])
        ),
        [
            ("csv", "bad quantity", 2, "a.csv", 0.5),
            ("csv", MALFORMED, 1, "b.csv", 0.25),
            ("document", MALFORMED, 1, "d001", 0.5),
        ],
    )
