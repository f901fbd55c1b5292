"""Merge duplicate customer registrations into golden records and remap their related rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import sum_or_zero
from forecourt.jobs.corrections import MASTER_IDS, refresh_master_ids
from forecourt.jobs.steps import replace_tables
from forecourt.operators.duplicates import find_duplicate_keys
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import union_by_name
from forecourt.operators.skew import with_accurate_size
from forecourt.rules import DUPLICATE_KEY, LENIENT
from forecourt.sources.warehouse import Warehouse

MERGED_CUSTOMERS = "customers_merged"
MERGED_SALES = "sales_merged"
MERGED_TICKETS = "after_sales_merged"
MERGED_ADDRESSES = "customer_addresses_merged"

_SOURCES = {
    MERGED_SALES: "sales_raw",
    MERGED_TICKETS: "after_sales_raw",
    MERGED_ADDRESSES: "customer_addresses_raw",
}


def merge_customers(warehouse: Warehouse) -> None:
    """Publish one customer per master id, with sales, tickets and addresses remapped to those ids.

    The raw tables are unchanged, and the mapping is stored in ``customer_master_ids``.
    """
    refresh_master_ids(warehouse)
    id_mapping = warehouse.read(MASTER_IDS).filter(F.col("id") != F.col("master_id"))
    id_mapping = with_accurate_size(id_mapping.select("id", "master_id"))

    def remap_to_master_ids(table: str, column: str = "customer_id") -> DataFrame:
        mapped = lookup_join(
            warehouse.read(table), id_mapping.withColumnRenamed("id", column), [column]
        )
        return mapped.withColumn(column, F.coalesce("master_id", column)).drop(
            "master_id"
        )

    def build_merged_customers() -> DataFrame:
        return _build_golden_records(
            warehouse.read("customers_raw").join(id_mapping, "id", "left")
        )

    remap_plans = {
        name: partial(remap_to_master_ids, source) for name, source in _SOURCES.items()
    }
    replace_tables(warehouse, {MERGED_CUSTOMERS: build_merged_customers, **remap_plans})


def _build_golden_records(registrations: DataFrame) -> DataFrame:
    """Build one record per master id, using the most recently registered name and non-null birth date."""
    recency = F.struct("created_at", "id")
    dob = F.col("dob")
    return (
        registrations.withColumn("dob", LENIENT.birth_date())
        .groupBy(F.coalesce("master_id", "id").alias("master_id"))
        .agg(
            F.max_by("name", recency).alias("name"),
            F.max_by(dob, F.when(dob.isNotNull(), recency)).alias("dob"),
            F.min("created_at").alias("created_at"),
            F.count("*").alias("registrations"),
        )
        .withColumnRenamed("master_id", "id")
    )


def merged_customer_metrics(warehouse: Warehouse) -> DataFrame:
    """Return each merged customer with counts of related rows and suspected duplicate sales after the merge."""
    read = warehouse.read
    metric_tables = {
        "sale_rows": MERGED_SALES,
        "ticket_rows": MERGED_TICKETS,
        "address_rows": MERGED_ADDRESSES,
    }
    metric_dfs = [
        read(table).select("customer_id", F.lit(1).alias(name))
        for name, table in metric_tables.items()
    ]
    duplicates = find_duplicate_keys(
        read(MERGED_SALES), DUPLICATE_KEY
    ).withColumnRenamed("copies", "flagged_sales")
    metric_columns = [*metric_tables, "flagged_sales"]
    counts = (
        union_by_name([*metric_dfs, duplicates])
        .groupBy(F.col("customer_id").alias("id"))
        .agg(*[sum_or_zero(name).alias(name) for name in metric_columns])
    )
    return read(MERGED_CUSTOMERS).join(counts, "id", "left").fillna(0, metric_columns)
