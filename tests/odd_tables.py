"""Generate small synthetic tables that cover edge cases within the key constraints.

Values have low cardinality, so ties, duplicates and collisions are common. Any non-key column may
be null, some IDs differ only in case, whitespace or Unicode normalization, and some facts have no
matching dimension row. Keys are skewed: one customer, product and delivered transaction each
account for about a third of their table.
"""

from __future__ import annotations

import json
from decimal import Decimal
from random import Random

from tests.samples import CSV_HEADER
from tillhouse.functions.rules import VALIDATION_RULES
from tillhouse.schemas import CUSTOMER_ATTRIBUTES, SALE_COLUMNS

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
_CONFUSABLE_STRINGS = ("a", "A", "a ", " a", "", "é", "é", "～", "\U0001f600")
_CUSTOMERS = (*_CONFUSABLE_STRINGS, *(f"C{number}" for number in range(40)))
_PRODUCTS = (*_CONFUSABLE_STRINGS, *(f"P{number}" for number in range(15)))
_LABELS = (*_CONFUSABLE_STRINGS, "UNKNOWN", 'x,"y"\\', "null")
_PAYMENT_METHODS = ("Card", "card", "Cash", "Cash ", "Voucher")
_TIMESTAMPS = (
    "1969-12-31 23:59:59",
    "2024-02-29 12:00:00",
    *(f"2024-11-{day} 00:00:00" for day in ("01", "22", "29", "30")),
    *(f"2025-{month:02d}-01 00:00:00" for month in (7, 8, 9, 10, 11)),
    *(
        f"2025-11-{day} {time}"
        for day in (21, 27, 28, 29)
        for time in ("00:00:00", "23:59:59")
    ),
    "2025-12-01 00:00:00",
    "2026-01-04 07:30:00",
)
_DIRTY_VALUES = (
    "",
    " 2 ",
    "-1",
    "1e3",
    "abc",
    "0.00005",
    "3.5",
    "9" * 20,
    "2025-02-30",
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    ids = [*_CONFUSABLE_STRINGS, *(f"T{number}" for number in range(900))]

    def generate_sales(count: int, start_index: int) -> list[dict]:
        return [
            _generate_sale(rng, id_) for id_ in rng.sample(ids[start_index:], count)
        ]

    def generate_attributes(*columns: str) -> dict:
        return {column: rng.choice((*_LABELS[:6], None)) for column in columns}

    facts = [
        {
            **row,
            "customer_id": _skewed_choice(rng, _CUSTOMERS),
            "product_id": _skewed_choice(rng, _PRODUCTS),
            "payment_method_id": rng.choice((1, 1, 2, 5, 99)),
        }
        for row in (_generate_sale(rng, id_) for id_ in ids[:600])
    ]
    facts += [
        {**row, "transaction_id": f"again{n}"} for n, row in enumerate(facts[:20] * 2)
    ]
    return {
        "fact_sales": facts,
        "raw_sales": generate_sales(200, 500) + facts[:40],
        "rejected_sales": [
            {
                **row,
                "rejection_reason": VALIDATION_RULES[0].reason,
                "rejected_at": "2025-11-01 10:00:00",
            }
            for row in generate_sales(80, 500)
        ],
        "dim_customer": [
            {"customer_id": id_, **generate_attributes(*CUSTOMER_ATTRIBUTES)}
            for id_ in _CUSTOMERS[:-8]
        ],
        "dim_product": [
            {"product_id": id_, **generate_attributes("product_category")}
            for id_ in _PRODUCTS[:-4]
        ],
        "dim_payment_method": [
            {"payment_method_id": id_, "payment_method": name}
            for id_, name in zip((1, 2, 5), _PAYMENT_METHODS)
        ],
        "landed_sales": _generate_deliveries(rng, ids[550:700]),
        "csv_lines": _generate_csv_lines(rng, ids[550:]),
        "sale_documents": _generate_documents(rng, ids[550:]),
    }


def _skewed_choice(rng: Random, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_sale(rng: Random, transaction_id: str | None) -> dict:
    price = Decimal(rng.choice(("10", "10", "19.99", "0.05")))
    discount = rng.choice((0, 0, 10, 50))
    quantity = Decimal(rng.choice(("1", "1", "2", "1.25", "0.5")))
    final_price = round(price * (100 - discount) / 100, 2)
    record = {
        "customer_id": _skewed_choice(rng, _CUSTOMERS),
        **{
            column: rng.choice(_LABELS[:2] * 8 + _LABELS)
            for column in CUSTOMER_ATTRIBUTES
        },
        "product_id": _skewed_choice(rng, _PRODUCTS),
        "product_category": rng.choice(_LABELS),
        "original_price": price,
        "discount_pct": discount,
        "final_price": final_price,
        "quantity": quantity,
        "purchase_amount": final_price * quantity
        + Decimal(rng.choice(("0", "0", "0.01"))),
        "payment_method": rng.choice(_PAYMENT_METHODS),
        "purchase_date": rng.choice(_TIMESTAMPS),
        "purchase_hour": rng.choice((0, 12, 12, 23)),
        "is_weekend": rng.choice((0, 1)),
        "is_black_friday": rng.choice((0, 0, 1)),
    }
    for column, value in record.items():
        if rng.random() < 0.03:
            record[column] = None
        elif not isinstance(value, str) and rng.random() < 0.02:
            record[column] = rng.choice((-1, 0, 2, 24, 101))
    return {"transaction_id": transaction_id, **record}


def _generate_deliveries(rng: Random, ids: list[str]) -> list[dict]:
    """Generate deliveries with some duplicate rows and IDs that are not ordered by cycle."""
    customers = (*_CUSTOMERS, *(f"guest{number}" for number in range(400)), *[None] * 9)
    rows = []
    for delivery_id in rng.sample(range(10_000), 450):
        cycle_no = rng.choice((1, 2, 4))
        rows.append(
            {
                **_generate_sale(rng, _skewed_choice(rng, [*ids, None])),
                "customer_id": _skewed_choice(rng, customers),
                "delivery_id": delivery_id,
                "cycle_no": cycle_no,
                "source_kind": rng.choice(
                    ("csv", "csv", "document", "document", "CSV")
                ),
                "landed_at": f"2025-12-01 00:{cycle_no}{rng.choice(('0:00', '9:59'))}",
            }
        )
    return rows + rows[:30]


def _maybe_corrupt_value(rng: Random, record: dict) -> dict:
    """Corrupt one field of the record in place with 20% probability."""
    if rng.random() < 0.2:
        record[rng.choice(SALE_COLUMNS)] = rng.choice(_DIRTY_VALUES)
    return record


def _generate_csv_lines(rng: Random, ids: list[str]) -> list[dict]:
    def format_cell(value) -> str:
        text = "" if value is None else str(value)
        is_quoted = '"' in text or rng.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    def generate_line() -> str:
        text = ",".join(
            map(
                format_cell,
                _maybe_corrupt_value(
                    rng, _generate_sale(rng, rng.choice(ids))
                ).values(),
            )
        )
        return rng.choice(
            (text,) * 30 + ("", CSV_HEADER, text + ",", text[:20], '"' + text)
        )

    def get_header(file_name: str) -> str:
        return "\ufeff" + CSV_HEADER if file_name == "B.csv" else CSV_HEADER

    line_counts = {
        ("a.csv", 7): 60,
        ("B.csv", 7): 40,
        ("_in folder/café 100%+1.csv", 8): 60,
        ("header only.csv", 8): 0,
        ("c.CSV", 8): 5,
        ("d.csv.tmp", 8): 5,
    }
    return [
        {
            "object_key": file_name,
            "cycle_no": cycle_no,
            "line_no": line_no,
            "line_text": text,
        }
        for (file_name, cycle_no), count in line_counts.items()
        for line_no, text in enumerate(
            [get_header(file_name), *(generate_line() for _ in range(count))], 1
        )
    ]


def _generate_documents(rng: Random, ids: list[str]) -> list[dict]:
    def generate_json() -> str:
        record = _maybe_corrupt_value(rng, _generate_sale(rng, rng.choice(ids)))
        if rng.random() < 0.2:
            field = rng.choice((*SALE_COLUMNS, "City", "note"))
            record[field] = rng.choice((True, 7, 2.5, [1], {"quantity": 3}, None))
        payload = json.dumps(record, default=float, ensure_ascii=rng.random() < 0.5)
        corrupted = (
            payload[:-9],
            payload + "}",
            f"[{payload}]",
            "{}",
            payload[:-1] + ', "city": "last"}',
        )
        return rng.choice((payload,) * 30 + corrupted)

    return [
        {
            "doc_id": f"d{number:03d}",
            "cycle_no": 7 + number // 80,
            "doc_json": generate_json(),
        }
        for number in range(160)
    ]
