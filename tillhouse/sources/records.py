"""Convert 18 raw string values to a typed sale record. Shared by the CSV and document sources.

Spark's casts accept formats that are invalid in a sale, such as ``1e3`` or a bare year, so each
value is validated against a pattern before it is cast. Casts to decimals round half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField

from tillhouse.schemas import INT, NUMBER, SALE_SCHEMA, SALE_KEY, TEXT

UNKNOWN = "UNKNOWN"
MALFORMED = "malformed record"

# The accepted formats: a plain decimal, and an ISO date with an optional time and offset.
DECIMAL_PATTERN = r"^ *-?\d+(?:\.\d+)? *\z"
ISO_DATE_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?(?:Z|[+-]\d\d:\d\d)?\z"
)


def with_sale_columns(df: DataFrame, raw_values: Column) -> DataFrame:
    """Add the 18 sale columns, parsed from the ``raw_values`` array, and ``problem``.

    Empty text becomes ``UNKNOWN`` and empty numbers become null, but the transaction ID, date and
    hour are required. ``problem`` holds the first parse error, or null for a well-formed record.
    """
    fields = [
        (field, f"get(cells, {index})") for index, field in enumerate(SALE_SCHEMA)
    ]
    error_cases = " ".join(
        f"WHEN {_is_invalid(field, expr)} THEN 'bad {field.name}'"
        for field, expr in fields
    )
    error_expr = f"CASE WHEN NOT array_size(cells) <=> {len(SALE_SCHEMA)} THEN '{MALFORMED}' {error_cases} END"
    return (
        df.withColumn("cells", raw_values)
        .selectExpr(
            "*", *(f"{_typed(field, expr)} AS {field.name}" for field, expr in fields)
        )
        .selectExpr("* EXCEPT (cells)", f"{error_expr} AS problem")
    )


def _typed(field: StructField, expr: str) -> str:
    """Build SQL that casts ``expr`` to the field's type, yielding null for invalid values."""
    if field.dataType == TEXT:
        default = "NULL" if field.name in SALE_KEY else f"'{UNKNOWN}'"
        return f"IF({expr} = '', {default}, {expr})"
    if field.dataType == NUMBER:
        return f"try_cast({_null_unless_matches(expr, DECIMAL_PATTERN)} AS {NUMBER.simpleString()})"
    if field.dataType == INT:
        return f"try_cast(try_cast({_null_unless_matches(expr, DECIMAL_PATTERN)} AS decimal(10, 0)) AS int)"
    default_time = f"IF(length({expr}) < 19, 'T00:00:00', '')"
    default_zone = f"IF(length({expr}) IN (10, 19), 'Z', '')"
    iso_timestamp = (
        f"left({expr}, 10) || {default_time} || substr({expr}, 11) || {default_zone}"
    )
    return f"IF({expr} RLIKE r'{ISO_DATE_PATTERN}', try_cast({iso_timestamp} AS timestamp_ltz), NULL)"


def _null_unless_matches(expr: str, pattern: str) -> str:
    return f"IF({expr} RLIKE r'{pattern}', {expr}, NULL)"


def _is_invalid(field: StructField, expr: str) -> str:
    allow_blank = field.dataType == NUMBER
    return f"{field.name} IS NULL" + (
        f" AND NOT trim({expr}) <=> ''" if allow_blank else ""
    )
