"""Maintain the address book (one row per address) and address history (one row per period at an address)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.jobs.delivery import read_delivery, set_aside
from forecourt.jobs.steps import run_concurrently
from forecourt.plans.address_files import get_valid_records
from forecourt.plans.addresses import (
    build_address_history,
    upsert_versions,
    get_latest_versions,
)
from forecourt.sources.warehouse import Warehouse

ADDRESS_BOOK = "address_book"
RECORDS_WITHOUT_ID = "address_records_without_id"
ADDRESS_HISTORY = "customer_address_history"


def merge_files(warehouse: Warehouse, folder: str) -> DataFrame:
    """Upsert files from the drop folder into the address book, keeping the latest version of each id.

    The first run seeds the address book from the landing table. Returns the full table, with each row's
    ``outcome`` for this run. The merge is idempotent and independent of file order.
    """
    spark = warehouse.spark
    if not warehouse.exists(ADDRESS_BOOK):
        warehouse.replace(
            ADDRESS_BOOK, get_latest_versions(warehouse.read("customer_addresses_raw"))
        )
    delivery = read_delivery(spark, folder)
    valid_records = get_valid_records(delivery.records)
    merged = upsert_versions(warehouse.read(ADDRESS_BOOK), valid_records)
    records_without_id = valid_records.filter(F.isnull("id"))

    steps = {
        ADDRESS_BOOK: lambda: warehouse.write(ADDRESS_BOOK, merged),
        "set_aside": lambda: set_aside(warehouse, delivery),
        RECORDS_WITHOUT_ID: lambda: warehouse.replace_where(
            RECORDS_WITHOUT_ID, records_without_id, "source_file", delivery.files
        ),
    }
    write_result = run_concurrently(spark, steps)[ADDRESS_BOOK]
    warehouse.replace(ADDRESS_BOOK, write_result.drop("outcome"))
    return write_result.read(spark)


def refresh_address_history(warehouse: Warehouse) -> None:
    """Rebuild the customer address history table."""
    warehouse.replace(
        ADDRESS_HISTORY, build_address_history(warehouse.read("customer_addresses_raw"))
    )
