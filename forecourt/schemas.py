"""Schemas and constraints for the warehouse's source tables and marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition; ``width`` is the maximum string length in characters."""

    name: str
    type: DataType
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition; ``cluster_by`` is the storage sort order, which enables file skipping on those columns."""

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}


CUSTOMERS_RAW = Table(
    "customers_raw",
    (
        Field("id", LONG),
        Field("name", TEXT, 100),
        Field("dob", TEXT, 20),
        Field("created_at", TIMESTAMP),
    ),
    primary_key="id",
)

SALES_RAW = Table(
    "sales_raw",
    (
        Field("vin", TEXT, 20),
        Field("customer_id", LONG),
        Field("model", TEXT, 50),
        Field("invoice_date", DATE),
        Field("price", TEXT, 20),
        Field("created_at", TIMESTAMP),
    ),
    cluster_by=("invoice_date", "vin", "created_at"),
)

TICKETS_RAW = Table(
    "after_sales_raw",
    (
        Field("service_ticket", TEXT, 20),
        Field("vin", TEXT, 20),
        Field("customer_id", LONG),
        Field("model", TEXT, 50),
        Field("service_date", DATE),
        Field("service_type", TEXT, 10),
        Field("created_at", TIMESTAMP),
    ),
)

# Required columns of every delivered address CSV file.
ADDRESS_FILE = Table(
    "address_file",
    (
        Field("id", LONG),
        Field("customer_id", LONG),
        Field("address", TEXT, 255),
        Field("city", TEXT, 100),
        Field("province", TEXT, 100),
        Field("created_at", TIMESTAMP),
    ),
)

ADDRESSES_RAW = Table(
    "customer_addresses_raw",
    (
        *ADDRESS_FILE.fields,
        Field("ingested_at", TIMESTAMP),
        Field("source_file", TEXT, 100),
    ),
)

# The address feed archive: every delivered file and its records as raw text.
ARCHIVED_FILES = Table(
    "address_files",
    (
        Field("file_name", TEXT),
        Field("header_line", TEXT),
        Field("arrived_at", TIMESTAMP),
    ),
)

ARCHIVED_RECORDS = Table(
    "address_file_records",
    (Field("record_id", LONG), Field("file_name", TEXT), Field("record_text", TEXT)),
)

PLACE_NAMES = Table("place_names", (Field("city", TEXT), Field("province", TEXT)))

DUPLICATE_REVIEWS = Table(
    "duplicate_reviews",
    (
        Field("review_id", LONG),
        Field("customer_id", LONG),
        Field("model", TEXT),
        Field("invoice_date", DATE),
        Field("is_double_entry", INT),
        Field("reviewed_at", TIMESTAMP),
    ),
)

SALES_MART = Table(
    "dm_sales_summary",
    (
        Field("periode", TEXT, required=True),
        Field("class", TEXT),
        Field("model", TEXT, 50, required=True),
        Field("total", LONG, required=True),
    ),
)

ACTIVITY_MART = Table(
    "dm_aftersales_activity",
    (
        Field("periode", TEXT, required=True),
        Field("vin", TEXT, 20, required=True),
        Field("customer_name", TEXT, 100),
        Field("address", TEXT, 500),
        Field("count_service", INT),
        Field("priority", TEXT),
    ),
)

RAW_LAYER = (CUSTOMERS_RAW, SALES_RAW, TICKETS_RAW, ADDRESSES_RAW)

SOURCE_TABLES = {
    table.name: table
    for table in (
        *RAW_LAYER,
        ARCHIVED_FILES,
        ARCHIVED_RECORDS,
        PLACE_NAMES,
        DUPLICATE_REVIEWS,
    )
}

# Maximum lengths used to declare each table's string columns in a database.
TEXT_WIDTHS = {table.name: table.widths for table in RAW_LAYER} | {
    "customers_clean": {"name": CUSTOMERS_RAW.widths["name"], "customer_type": 10},
    "sales_clean": SALES_RAW.widths,
    "after_sales_clean": TICKETS_RAW.widths,
    "customer_addresses_clean": ADDRESSES_RAW.widths,
    SALES_MART.name: SALES_MART.widths | {"periode": 7, "class": 10},
    ACTIVITY_MART.name: ACTIVITY_MART.widths | {"periode": 4, "priority": 10},
}
