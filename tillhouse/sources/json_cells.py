"""Extract sale fields from JSON documents as strings, in Arrow batches on the executors.

Spark's ``from_json`` rounds numbers to doubles, can't distinguish ``"true"`` from ``true`` and
ignores trailing content after the object. Python's decoder has none of these issues, and it is
faster than guarding against them with regular expressions.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_DOWN, Context, Decimal

import pyarrow as pa

from tillhouse.schemas import SALE_COLUMNS

# Numeric fields: amounts keep their fractional part, and the rest are truncated toward zero.
AMOUNT_FIELDS = ("original_price", "final_price", "purchase_amount")
INTEGER_FIELDS = (
    "discount_pct",
    "quantity",
    "purchase_hour",
    "is_weekend",
    "is_black_friday",
)

# Far more precision than any sale column needs, but bounded so that 1e999999 is safe to expand.
_DECIMAL_CONTEXT = Context(prec=60, Emin=-60, Emax=60, rounding=ROUND_DOWN, traps=[])
_FRACTIONAL_NUMBER_PATTERN = re.compile(r" *(-?[0-9]+)\.[0-9]+ *")
_SURROGATE_ESCAPE_PATTERN = re.compile(r"\\u[dD]")


def document_cells(texts: pa.Array) -> pa.Array:
    """Extract each document's 18 sale fields by exact name; null if it is not a JSON object.

    Missing or null fields become empty strings, and fields of the wrong type become null.
    """
    return _extract_fields(texts, {})


def cells_and_id(texts: pa.Array) -> pa.Array:
    """Extract the same fields as ``document_cells``, followed by the document's ``_id``."""
    return _extract_fields(texts, {"_id": _parse_exported_id})


def _extract_fields(texts: pa.Array, extra_parsers: dict) -> pa.Array:
    decoder = json.JSONDecoder(
        parse_int=str,
        parse_float=_DECIMAL_CONTEXT.create_decimal,
        parse_constant=_reject_json_constant,
    )
    parsers = dict.fromkeys(SALE_COLUMNS, _parse_text) | extra_parsers
    parsers |= dict.fromkeys(AMOUNT_FIELDS, _parse_amount) | dict.fromkeys(
        INTEGER_FIELDS, _parse_integer
    )

    def parse_document(text: str | None) -> list[str | None] | None:
        """Return the field values; None for malformed JSON or a value with a lone surrogate."""
        try:
            document = decoder.decode(text) if text else None
            if not isinstance(document, dict):
                return None
            values = [parse(document.get(name)) for name, parse in parsers.items()]
            if _SURROGATE_ESCAPE_PATTERN.search(text):
                "".join(filter(None, values)).encode()
        except (ValueError, RecursionError):
            return None
        return values

    return pa.array(map(parse_document, texts.to_pylist()), pa.list_(pa.string()))


def _parse_exported_id(value: object) -> str | None:
    """Parse a plain ID or an Extended JSON wrapper such as ``{"$oid": "65a0"}``."""
    if isinstance(value, dict) and len(value) == 1:
        (value,) = value.values()
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def _parse_text(value: object) -> str | None:
    """Return strings unchanged, including JSON integers, which are decoded as strings."""
    if isinstance(value, str):
        return value
    return "" if value is None else None


def _parse_amount(value: object) -> str | None:
    return f"{value:f}" if isinstance(value, Decimal) else _parse_text(value)


def _parse_integer(value: object) -> str | None:
    text = _parse_amount(value)
    if text and "." in text and (match := _FRACTIONAL_NUMBER_PATTERN.fullmatch(text)):
        return match[1]
    return text
