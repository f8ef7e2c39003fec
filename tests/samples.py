"""Factories for small test records, DataFrames and files. All sales and customers are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType, TimestampType

from tillhouse.schemas import SALE_COLUMNS
from tillhouse.storage.snapshot import SNAPSHOT_SCHEMAS

CSV_HEADER = ",".join(SALE_COLUMNS)

_VALID_SALE = {
    "customer_id": "C1",
    "age_group": "25-34",
    "gender": "F",
    "city": "Austin",
    "customer_segment": "Loyal",
    "product_id": "P1",
    "product_category": "Toys",
    "original_price": 10,
    "discount_pct": 0,
    "final_price": 10,
    "quantity": 1,
    "purchase_amount": 10,
    "payment_method": "Card",
    "purchase_date": "2025-11-27",
    "purchase_hour": 12,
    "is_weekend": 0,
    "is_black_friday": 0,
}


def make_sale(transaction_id: str | None = "T1", **changes) -> dict:
    """Build a valid sale of one unit priced at 10, with ``changes`` overriding or adding fields."""
    return {"transaction_id": transaction_id, **_VALID_SALE, **changes}


def make_fact(transaction_id: str = "T1", **changes) -> dict:
    return make_sale(transaction_id, **{"payment_method_id": 1, **changes})


def make_delivery(
    delivery_id: int, transaction_id: str | None, cycle_no: int = 1, **changes
) -> dict:
    metadata = {"source_kind": "csv", "landed_at": f"2025-12-01 00:{cycle_no - 1}5:00"}
    return make_sale(
        transaction_id, delivery_id=delivery_id, cycle_no=cycle_no, **metadata | changes
    )


def csv_line(transaction_id: str = "T1", **changes) -> str:
    """Format a sale as a CSV line. Values are not escaped, so callers must handle quoting."""
    sale = make_sale(transaction_id, **changes)
    return ",".join(str(sale[column]) for column in SALE_COLUMNS)


def make_document(transaction_id: str = "T1", **changes) -> str:
    return json.dumps(make_sale(transaction_id, **changes))


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, casting numbers and ISO dates to ``schema``. Missing fields are null."""

    def cast_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and isinstance(
            data_type, TimestampType | TimestampNTZType
        ):
            return datetime.fromisoformat(value)
        return value

    typed_rows = [
        {f.name: cast_value(row.get(f.name), f.dataType) for f in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_df_from_tuples(
    spark: SparkSession, ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id int, name string"``."""
    schema = StructType.fromDDL(ddl)
    return create_df(spark, schema, (dict(zip(schema.names, row)) for row in rows))


def write_parquet(path: Path, schema: StructType, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)


def write_snapshot(snapshot_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    for name, rows in tables.items():
        write_parquet(snapshot_dir / f"{name}.parquet", SNAPSHOT_SCHEMAS[name], rows)
    return str(snapshot_dir)


def write_file(
    base_dir: str | Path, relative_path: str, *lines: str, line_end: str = "\n"
) -> None:
    path = Path(base_dir, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
