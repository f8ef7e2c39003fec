"""Test strict CSV parsing, line ordering, export and conversion to documents.

All malformed lines are synthetic.
"""

from __future__ import annotations

import csv
import json
from collections import Counter
from decimal import Decimal

import pytest

from tests.comparison import assert_rows_equal, collect_records, collect_sorted_rows
from tests.odd_tables import generate_edge_case_tables
from tests.samples import (
    csv_line,
    create_df,
    create_df_from_tuples,
    make_sale,
    parse_utc,
    write_file,
)
from tillhouse.schemas import SALE_SCHEMA, SALE_COLUMNS
from tillhouse.sources.csv_files import export_chunks, parse_lines, read_chunks
from tillhouse.sources.lines import read_lines
from tillhouse.sources.records import MALFORMED

VALID_CELLS = (
    ("city", "", "UNKNOWN"),
    ("city", '""', "UNKNOWN"),
    ("city", " Austin ", " Austin "),
    ("city", '"a, ""b"""', 'a, "b"'),
    ("city", "back\\", "back\\"),
    ("city", '"' + 'long,""' * 5000 + '"', 'long,"' * 5000),
    ("quantity", "", None),
    ("quantity", '" 2.5 "', Decimal("2.5")),
    ("quantity", "0.00005", Decimal("0.0001")),
    ("quantity", "-0.00005", Decimal("-0.0001")),
    ("quantity", "0.00004" + "9" * 60, Decimal(0)),
    ("quantity", "0" * 60 + "7", Decimal(7)),
    ("purchase_hour", "10.5", 11),
    ("purchase_hour", "10.49999", 10),
    ("purchase_hour", "-0.5", -1),
    ("purchase_date", "2025-03-09", parse_utc("2025-03-09")),
    ("purchase_date", "2025-03-09 02:30:00", parse_utc("2025-03-09 02:30:00")),
    ("purchase_date", "2025-03-09T01:00:00+02:00", parse_utc("2025-03-08 23:00:00")),
    ("purchase_date", "2025-03-09Z", parse_utc("2025-03-09")),
)
INVALID_CELLS = {
    "transaction_id": ("",),
    "quantity": ("abc", "1e3", "+1", ".5", "5.", "NaN", "1 000", "\t1", "9" * 15, "٣"),
    "purchase_hour": ("", " ", "2147483648"),
    "purchase_date": (
        "",
        "2025",
        "2025-02-30",
        "2025-1-1",
        "2025-01-01 24:00:00",
        " 2025-01-01",
    ),
}
MALFORMED_LINES = (
    csv_line() + ",",
    csv_line().rpartition(",")[0],
    csv_line(city='"open'),
    csv_line(city='"a"b'),
    csv_line(city='a"b'),
)


def parse_to_records(spark, lines) -> list[dict]:
    lines_df = create_df_from_tuples(
        spark, "place int, line_text string", enumerate(lines)
    )
    return collect_records(parse_lines(lines_df))


def test_cells_are_parsed_by_position(spark):
    records = parse_to_records(
        spark, [csv_line(**{column: cell}) for column, cell, _ in VALID_CELLS]
    )
    for record, (column, cell, expected) in zip(records, VALID_CELLS, strict=True):
        assert (record["problem"], record[column]) == (None, expected), cell


def test_invalid_lines_report_parse_errors(spark):
    cases = [
        (csv_line(**{column: cell}), f"bad {column}")
        for column, cells in INVALID_CELLS.items()
        for cell in cells
    ] + [(line, MALFORMED) for line in MALFORMED_LINES]
    records = parse_to_records(spark, [line for line, _ in cases])
    assert [(record["line_text"], record["problem"]) for record in records] == cases


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 2001)]
    write_file(tmp_path, "cycle_no=3/big file+%.csv", *lines, line_end="\r\n")
    write_file(tmp_path, "sub/small.csv", "only")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        lines_df = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows_equal(
        lines_df.select("object_key", "cycle_no", "line_no", "line_text"),
        [("big file+%.csv", 3, *numbered_line) for numbered_line in enumerate(lines, 1)]
        + [("sub/small.csv", None, 1, "only")],
    )


def test_export_round_trips_and_respects_records_per_file(spark, tmp_path):
    cities = (
        "two\nlines",
        "cr\rlf\r\n",
        " padded ",
        '"',
        "\\",
        '\\"',
        "#",
        "\\N",
        "x" * 9000,
    )
    rows = generate_edge_case_tables()["raw_sales"] + [
        make_sale(f"#{n}", city=city) for n, city in enumerate(cities)
    ]
    rows.append(
        make_sale(
            "exact", purchase_date="2025-11-02 08:30:00.000001", quantity="0.0001"
        )
    )
    export_dir = tmp_path / "export"
    export_chunks(
        create_df(spark, SALE_SCHEMA, rows).repartition(3),
        str(export_dir),
        records_per_file=50,
    )

    row_counts = {}
    for path in export_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert tuple(header) == SALE_COLUMNS and len(records) <= 50
        row_counts[path.name] = len(records)
    reloaded_df = read_chunks(spark, str(export_dir))
    assert Counter(collect_sorted_rows(reloaded_df, "file_name", "file_rows")) == {
        (file_name, count): count for file_name, count in row_counts.items()
    }
    empty_as_null = [
        {column: None if v == "" else v for column, v in row.items()} for row in rows
    ]
    assert collect_sorted_rows(reloaded_df, *SALE_COLUMNS) == collect_sorted_rows(
        create_df(spark, SALE_SCHEMA, empty_as_null)
    )


def test_export_rejects_zero_records_per_file(spark, tmp_path):
    with pytest.raises(ValueError, match="records_per_file"):
        export_chunks(spark.range(1), str(tmp_path / "export"), records_per_file=0)
