"""Explicit schemas for sale records and warehouse tables. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
NUMBER = DecimalType(18, 4)
TOTAL = DecimalType(38, 4)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """The location, schema and primary key of a warehouse table.

    ``key`` is the primary key, and ``null_is_key`` treats null as a valid key value. Files
    are sorted by ``sort_by`` so that Parquet statistics prune scans. ``audit`` columns are
    stored with each row but only returned on request.
    """

    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...]
    null_is_key: bool = False
    sort_by: tuple[str, ...] = ()
    audit: tuple[StructField, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# The flags are numeric so that an invalid value such as 2 reaches validation and is rejected.
SALE_SCHEMA = schema(
    transaction_id=TEXT,
    customer_id=TEXT,
    age_group=TEXT,
    gender=TEXT,
    city=TEXT,
    customer_segment=TEXT,
    product_id=TEXT,
    product_category=TEXT,
    original_price=NUMBER,
    discount_pct=NUMBER,
    final_price=NUMBER,
    quantity=NUMBER,
    purchase_amount=NUMBER,
    payment_method=TEXT,
    purchase_date=TIMESTAMP,
    purchase_hour=INT,
    is_weekend=NUMBER,
    is_black_friday=NUMBER,
)
SALE_COLUMNS = tuple(SALE_SCHEMA.fieldNames())
SALE_KEY = ("transaction_id",)
CUSTOMER_ATTRIBUTES = ("age_group", "gender", "city", "customer_segment")

CSV_SOURCE = "csv"
DOCUMENT_SOURCE = "document"
CYCLE_SECONDS = 600

# A delivery is one parsed sale as ingested; the same sale may be delivered multiple times.
DELIVERY_SCHEMA = schema(
    schema(delivery_id=BIGINT, cycle_no=INT, source_kind=TEXT, landed_at=TIMESTAMP),
    SALE_SCHEMA,
)
DELIVERY_ORDER = ("cycle_no", "delivery_id")

# The web shop has its own tables: daily offers (including unsold ones) and sales.
OFFER_SCHEMA = schema(
    product_id=TEXT, offer_date=DATE, original_price=NUMBER, discount_pct=NUMBER
)
OFFER_SALE_SCHEMA = schema(
    sale_id=BIGINT,
    customer_id=TEXT,
    product_id=TEXT,
    purchase_date=TIMESTAMP,
    quantity=NUMBER,
    purchase_amount=NUMBER,
)

RAW_SALES = TableSpec("raw", "raw_sales", SALE_SCHEMA, SALE_KEY, sort_by=SALE_KEY)
REJECTED_SALES = TableSpec(
    "raw",
    "rejected_sales",
    schema(SALE_SCHEMA, rejection_reason=TEXT, rejected_at=TimestampNTZType()),
    SALE_KEY,
    sort_by=SALE_KEY,
    audit=(StructField("rejected_cycle", INT),),
)
DIM_CUSTOMER = TableSpec(
    "dds",
    "dim_customer",
    schema(
        customer_id=TEXT, age_group=TEXT, gender=TEXT, city=TEXT, customer_segment=TEXT
    ),
    ("customer_id",),
)
DIM_PRODUCT = TableSpec(
    "dds",
    "dim_product",
    schema(product_id=TEXT, product_category=TEXT),
    ("product_id",),
)
DIM_PAYMENT_METHOD = TableSpec(
    "dds",
    "dim_payment_method",
    schema(payment_method_id=BIGINT, payment_method=TEXT),
    ("payment_method_id",),
)
FACT_SALES = TableSpec(
    "dds",
    "fact_sales",
    schema(
        transaction_id=TEXT,
        customer_id=TEXT,
        product_id=TEXT,
        payment_method_id=BIGINT,
        purchase_date=TIMESTAMP,
        purchase_hour=INT,
        original_price=NUMBER,
        discount_pct=NUMBER,
        final_price=NUMBER,
        quantity=NUMBER,
        purchase_amount=NUMBER,
        is_weekend=NUMBER,
        is_black_friday=NUMBER,
    ),
    SALE_KEY,
    sort_by=("purchase_date",),
    audit=(StructField("loaded_cycle", INT),),
)
SALES_PERFORMANCE = TableSpec(
    "mart",
    "sales_performance",
    schema(
        purchase_date=DATE,
        product_category=TEXT,
        total_amount=DOUBLE,
        mean_amount=DOUBLE,
        transaction_count=BIGINT,
        unique_customers=BIGINT,
    ),
    ("purchase_date", "product_category"),
    null_is_key=True,
    sort_by=("purchase_date", "product_category"),
)
CUSTOMER_PROFILE = TableSpec(
    "mart",
    "customer_profile",
    schema(
        customer_id=TEXT,
        total_amount=DOUBLE,
        total_items=BIGINT,
        preferred_category=TEXT,
        preferred_buying_day=TEXT,
    ),
    ("customer_id",),
    sort_by=("customer_id",),
)
DISCOUNT_ANALYSIS = TableSpec(
    "mart",
    "discount_analysis",
    schema(
        discount_type=TEXT,
        total_quantity=BIGINT,
        total_amount=DOUBLE,
        transaction_count=BIGINT,
    ),
    ("discount_type",),
)

RAW_TABLES = (RAW_SALES, REJECTED_SALES)
STAR_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_PAYMENT_METHOD, FACT_SALES)
MART_TABLES = (SALES_PERFORMANCE, CUSTOMER_PROFILE, DISCOUNT_ANALYSIS)
WAREHOUSE_TABLES = RAW_TABLES + STAR_TABLES + MART_TABLES
TABLES_BY_NAME = {spec.name: spec for spec in WAREHOUSE_TABLES}
