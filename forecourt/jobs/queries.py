"""Dry runs of the jobs.

Each function runs a job on a shallow clone of the tables in ``data_dir``, leaving the originals
unchanged, and returns the published output without run timestamps.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import (
    address_book,
    clean_layer,
    corrections,
    erasure,
    incremental,
    marts,
    refresh,
)
from forecourt.jobs.customer_merge import merge_customers, merged_customer_metrics
from forecourt.jobs.landing_repair import repair_landing_table
from forecourt.jobs.raw_layer import EXPORTED_TABLES, set_up_raw_layer
from forecourt.jobs.steps import replace_tables
from forecourt.rules import FOLDED, LENIENT, STRICT, CleaningRules
from forecourt.schemas import ACTIVITY_MART, RAW_LAYER, SALES_MART, Table
from forecourt.sources.warehouse import shallow_clone


def raw_tables_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the raw layer and return per-table counts of stored rows, rejected rows and nulls."""
    warehouse = shallow_clone(spark, data_dir)
    return set_up_raw_layer(
        warehouse, {name: warehouse.read(name) for name in EXPORTED_TABLES}
    )


def _build_clean_table(
    spark: SparkSession, data_dir: str, table: str, rules: CleaningRules
) -> DataFrame:
    warehouse = shallow_clone(spark, data_dir)
    clean_layer.refresh_clean_layer(warehouse, rules, [table])
    return warehouse.read(table)


def customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with their type and a birth date parsed from one of three exact formats."""
    return _build_clean_table(spark, data_dir, "customers_clean", STRICT)


def customers_clean_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with leniently parsed birth dates and five legal forms classified as companies."""
    return _build_clean_table(spark, data_dir, "customers_clean", LENIENT)


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with dot-separated prices parsed as numbers and suspected duplicates flagged."""
    return _build_clean_table(spark, data_dir, "sales_clean", STRICT)


def sales_clean_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales flagged as in ``sales_clean``, also accepting commas as separators in prices."""
    return _build_clean_table(spark, data_dir, "sales_clean", LENIENT)


def after_sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket once per sale of its VIN, or once with an orphan flag if no sale matches."""
    return _build_clean_table(spark, data_dir, "after_sales_clean", STRICT)


def after_sales_clean_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket exactly once, flagged as an orphan if its VIN has no matching sale."""
    return _build_clean_table(spark, data_dir, "after_sales_clean", LENIENT)


def customer_addresses_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with standardized city and province names."""
    return _build_clean_table(spark, data_dir, "customer_addresses_clean", STRICT)


def clean_layer_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean layer and its reports with the lenient rules and return data quality metrics."""
    warehouse = shallow_clone(spark, data_dir)
    clean_layer.refresh_clean_layer(warehouse, LENIENT)
    clean_layer.refresh_quality_reports(warehouse, LENIENT, cleaned_by=LENIENT)
    return clean_layer.clean_layer_metrics(warehouse)


def _build_mart(spark: SparkSession, data_dir: str, mart: Table) -> DataFrame:
    warehouse = shallow_clone(spark, data_dir)
    marts.refresh_marts(warehouse, [mart], marts.rows_from_raw)
    return marts.read_mart(warehouse, mart).select(mart.columns)


def sales_summary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month, price class and model, excluding suspected duplicates."""
    return _build_mart(spark, data_dir, SALES_MART)


def aftersales_activity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly service count and priority per vehicle, with the customer's name and address."""
    return _build_mart(spark, data_dir, ACTIVITY_MART)


def _build_collated_mart(spark: SparkSession, data_dir: str, mart: Table) -> DataFrame:
    warehouse = shallow_clone(spark, data_dir)
    refresh.refresh_datamart(warehouse, marts=[mart], rules=FOLDED)
    return warehouse.read(mart.name).select(mart.columns)


def sales_summary_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales mart with models grouped case- and accent-insensitively under ``min(model)``."""
    return _build_collated_mart(spark, data_dir, SALES_MART)


def aftersales_activity_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the after-sales mart, matching strings case- and accent-insensitively and keeping their minimum."""
    return _build_collated_mart(spark, data_dir, ACTIVITY_MART)


def aftersales_activity_latest_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the after-sales mart with each ticket counted once, using the customer's latest address."""
    warehouse = shallow_clone(spark, data_dir)
    marts.refresh_latest_address_mart(warehouse)
    return warehouse.read(marts.LATEST_ADDRESS_MART).drop("updated_at")


def mart_publish_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each mart only if all its rows are valid, and return violation counts per constraint."""
    return marts.refresh_marts_if_valid(
        shallow_clone(spark, data_dir), rows=marts.rows_from_raw
    )


def datamart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean layer and both marts, and return the first ten rows of each mart."""
    warehouse = shallow_clone(spark, data_dir)
    refresh.refresh_datamart(warehouse)
    return marts.preview_marts(warehouse)


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean layer and both marts, and return the row counts of the six tables."""
    warehouse = shallow_clone(spark, data_dir)
    refresh.refresh_datamart(warehouse)
    return refresh.count_rows(warehouse)


def sales_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the sales entered in the latest month and return the sales mart changes."""
    warehouse = shallow_clone(spark, data_dir)
    cut_off = incremental.latest_entry_month(warehouse.read("sales_raw"))
    incremental.publish_as_of(warehouse, SALES_MART, cut_off)
    return incremental.update_sales_mart(warehouse, cut_off)


def aftersales_activity_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load rows entered in the latest ticket month and return the after-sales mart changes."""
    warehouse = shallow_clone(spark, data_dir)
    cut_off = incremental.latest_entry_month(warehouse.read("after_sales_raw"))
    incremental.publish_as_of(warehouse, ACTIVITY_MART, cut_off)
    return incremental.update_activity_mart(warehouse, cut_off)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's address history as SCD Type 2 versions with validity periods."""
    warehouse = shallow_clone(spark, data_dir)
    address_book.refresh_address_history(warehouse)
    return warehouse.read(address_book.ADDRESS_HISTORY)


def sales_keep_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one record per sale, preserving the revenue of multi-vehicle orders."""
    warehouse = shallow_clone(spark, data_dir)
    corrections.remove_double_entries(warehouse)
    return warehouse.read(corrections.SURVIVING_SALES)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one master id to each cluster of linked registrations for the same customer."""
    warehouse = shallow_clone(spark, data_dir)
    corrections.refresh_master_ids(warehouse)
    return warehouse.read(corrections.MASTER_IDS)


def orphan_flag_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan tickets resolved by a late-arriving sale, with the time to resolution."""
    warehouse = shallow_clone(spark, data_dir)
    corrections.flag_tickets_as_entered(warehouse)
    return corrections.recheck_orphans(warehouse)


def service_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vehicles ranked within each year, highest priority first."""
    warehouse = shallow_clone(spark, data_dir)
    marts.export_worklist(warehouse)
    return warehouse.read(marts.WORKLIST)


def customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate registrations and return one record per customer with its related row counts."""
    warehouse = shallow_clone(spark, data_dir)
    merge_customers(warehouse)
    return merged_customer_metrics(warehouse)


def landing_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing table with duplicates from repeated loads removed."""
    return repair_landing_table(shallow_clone(spark, data_dir))


def inactive_customer_erasure(
    spark: SparkSession, data_dir: str, cut_off: date = date(2024, 1, 1)
) -> DataFrame:
    """Erase the PII of customers inactive since ``cut_off`` and return a report of all customers."""
    warehouse = shallow_clone(spark, data_dir)
    replace_tables(
        warehouse,
        {table.name: partial(warehouse.read, table.name) for table in RAW_LAYER},
    )
    refresh.refresh_datamart(warehouse)
    erasure.erase_inactive_customers(warehouse, cut_off)
    return erasure.erasure_report(warehouse)
