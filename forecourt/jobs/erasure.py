"""Erase the PII (names, birth dates, addresses) of long-inactive customers, retaining sales and tickets.

The customer ids are persisted first, and every later step only applies that list to the tables. Rerunning
an interrupted job therefore completes the erasure.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import parse_integer
from forecourt.jobs import address_book, customer_merge, marts
from forecourt.jobs.checked import rejected_table_name
from forecourt.jobs.landing import LANDING_TABLE, write_partitioned_by_file
from forecourt.jobs.landing_repair import REMOVED_ADDRESSES
from forecourt.jobs.refresh import DERIVED_TABLES, refresh_datamart
from forecourt.jobs.steps import replace_tables
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import union_by_name
from forecourt.operators.skew import with_accurate_size
from forecourt.schemas import ACTIVITY_MART, ADDRESSES_RAW
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.addresses import CURRENT_ADDRESSES

log = logging.getLogger(__name__)

ERASED_CUSTOMERS = "erased_customers"

# Tables in which each row is an address belonging to a ``customer_id``.
_ADDRESS_TABLES = (
    rejected_table_name(ADDRESSES_RAW),
    REMOVED_ADDRESSES,
    address_book.ADDRESS_BOOK,
    address_book.ADDRESS_HISTORY,
    address_book.RECORDS_WITHOUT_ID,
    CURRENT_ADDRESSES.log,
)
# Jobs not covered by a datamart refresh, mapped to their output tables that contain PII.
_DOWNSTREAM_JOBS = {
    marts.refresh_latest_address_mart: (marts.LATEST_ADDRESS_MART,),
    customer_merge.merge_customers: (
        customer_merge.MERGED_CUSTOMERS,
        customer_merge.MERGED_ADDRESSES,
    ),
}


def erase_inactive_customers(warehouse: Warehouse, cutoff: date) -> list[str]:
    """Erase PII from all tables for customers whose last registration, purchase or visit predates the cutoff.

    Superseded files are deleted only if this ``warehouse`` instance wrote them. Folders written by other
    runs are returned instead, and the erasure is complete once their owner has expired them.
    Source CSV files, their archive and their quarantined raw records are not modified.
    """
    warehouse.replace(ERASED_CUSTOMERS, _find_customers_to_erase(warehouse, cutoff))
    erased_ids = with_accurate_size(
        warehouse.read(ERASED_CUSTOMERS).select(F.col("id").alias("customer_id"))
    )
    changed_tables = [
        *_erase_stored_values(warehouse, erased_ids),
        *DERIVED_TABLES,
        rejected_table_name(ACTIVITY_MART),
    ]
    refresh_datamart(warehouse)
    for job, tables in _DOWNSTREAM_JOBS.items():
        if warehouse.exists(tables[0]):
            job(warehouse)
            changed_tables += tables

    remaining_folders = [
        folder
        for name in changed_tables
        for folder in warehouse.discard_superseded(name)
    ]
    for folder in remaining_folders:
        log.warning("%s is from another run and may still hold erased values", folder)
    return remaining_folders


def erasure_report(warehouse: Warehouse) -> DataFrame:
    """Return every customer in the clean layer with their last activity, erasure status and address counts."""
    erased = warehouse.read(ERASED_CUSTOMERS).withColumn("is_erased", F.lit(1))
    metric_columns = ["is_erased", "address_rows", "deleted_addresses"]
    return (
        warehouse.read("customers_clean")
        .join(_get_customer_activity(warehouse, "customer_addresses_clean"), "id")
        .join(erased, "id", "left")
        .select("id", "name", "dob", "last_activity", *metric_columns)
        .fillna(0, metric_columns)
    )


def _get_customer_activity(warehouse: Warehouse, address_table: str) -> DataFrame:
    """Return each registered customer's ``last_activity`` and ``address_rows`` count in ``address_table``."""
    read = warehouse.read
    customer_id = F.col("customer_id").alias("id")
    registration_date = F.col("created_at").cast("date").alias("day")
    events = [
        read("customers_raw").select(
            "id", registration_date, F.lit(True).alias("is_listed")
        ),
        read("sales_raw").select(customer_id, F.col("invoice_date").alias("day")),
        read("after_sales_raw").select(customer_id, F.col("service_date").alias("day")),
        read(address_table).select(customer_id, F.lit(True).alias("is_address")),
    ]
    metrics = F.max("day").alias("last_activity"), F.count("is_address").alias(
        "address_rows"
    )
    return (
        union_by_name(events)
        .groupBy("id")
        .agg(*metrics, F.bool_or("is_listed").alias("listed"))
        .filter("listed")
    )


def _find_customers_to_erase(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return inactive and previously erased customer ids, each with its maximum address count across runs."""
    inactive = _get_customer_activity(warehouse, LANDING_TABLE).filter(
        F.col("last_activity") < cutoff
    )
    inactive = inactive.select("id", F.col("address_rows").alias("deleted_addresses"))
    if not warehouse.exists(ERASED_CUSTOMERS):
        return inactive
    combined = inactive.union(warehouse.read(ERASED_CUSTOMERS))
    return combined.groupBy("id").agg(
        F.max("deleted_addresses").alias("deleted_addresses")
    )


def _erase_stored_values(warehouse: Warehouse, erased_ids: DataFrame) -> list[str]:
    """Erase PII from the raw and auxiliary tables that are not rebuilt from others, and return their names."""
    read = warehouse.read

    def exclude_erased(df: DataFrame) -> DataFrame:
        return lookup_join(df, erased_ids, ["customer_id"], "left_anti")

    def redact_customers() -> DataFrame:
        joined = read("customers_raw").join(
            erased_ids, F.col("id") == F.col("customer_id"), "left"
        )
        redacted_columns = {
            name: F.when(F.isnull("customer_id"), F.col(name))
            for name in ("name", "dob")
        }
        return joined.withColumns(redacted_columns).drop("customer_id")

    def filter_rejected_values() -> DataFrame:
        customer_id = F.when(
            F.col("table_name") == "customers_raw", parse_integer(F.col("row_key"))
        )
        return exclude_erased(
            read("rejected_values").withColumn("customer_id", customer_id)
        ).drop("customer_id")

    plans = {
        name: partial(exclude_erased, read(name))
        for name in filter(warehouse.exists, _ADDRESS_TABLES)
    }
    plans["customers_raw"] = redact_customers
    if warehouse.exists("rejected_values"):
        plans["rejected_values"] = filter_rejected_values
    replace_tables(warehouse, plans)
    warehouse.replace(
        LANDING_TABLE,
        write_partitioned_by_file(warehouse, exclude_erased(read(LANDING_TABLE))),
    )
    return [*plans, LANDING_TABLE]
