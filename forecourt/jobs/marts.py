"""Publish and read the data marts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import run_timestamp
from forecourt.jobs.checked import (
    ValidatedRows,
    rejected_table_name,
    replace_validated,
    write_validated,
)
from forecourt.jobs.steps import run_concurrently
from forecourt.operators.constraints import count_violations
from forecourt.operators.rows import union_by_name
from forecourt.plans import service
from forecourt.plans.sales import get_revenue_sales, build_sales_summary
from forecourt.rules import STRICT, CleaningRules
from forecourt.schemas import ACTIVITY_MART, SALES_MART, Table
from forecourt.sources.warehouse import Warehouse

MARTS = (SALES_MART, ACTIVITY_MART)
CLEAN_INPUTS = {
    SALES_MART: ("sales_clean",),
    ACTIVITY_MART: ("after_sales_clean", "customers_clean", "customer_addresses_clean"),
}
LATEST_ADDRESS_MART = "dm_aftersales_activity_latest_address"
WORKLIST = "service_worklist"

# Reads a table by name, e.g. ``Warehouse.read``.
Reader = Callable[[str], DataFrame]


def rows_from_raw(mart: Table, read: Reader) -> DataFrame:
    """Build a mart's candidate rows directly from the raw tables."""
    if mart == SALES_MART:
        return build_sales_summary(get_revenue_sales(read("sales_raw")))
    return service.build_activity_from_raw(
        read("after_sales_raw"),
        read("sales_raw"),
        read("customers_raw"),
        read("customer_addresses_raw"),
    )


def rows_from_clean(
    mart: Table, read: Reader, rules: CleaningRules = STRICT
) -> DataFrame:
    """Build a mart's candidate rows from stored tables that were cleaned with ``rules``."""
    if mart == SALES_MART:
        return build_sales_summary(
            read("sales_clean").filter(F.col("is_duplicate_flag") == 0), rules
        )
    return service.build_activity_from_clean(
        *map(read, CLEAN_INPUTS[ACTIVITY_MART]), rules
    )


def refresh_marts(
    warehouse: Warehouse,
    marts: Sequence[Table] = MARTS,
    rows: Callable[[Table, Reader], DataFrame] = rows_from_clean,
    now: datetime | None = None,
) -> None:
    """Rebuild the marts, routing rows that violate a constraint to ``<mart>_refused``."""
    write_results = _write_marts(warehouse, marts, rows, now)
    for mart in marts:
        replace_validated(warehouse, mart, write_results[mart.name])


def refresh_marts_if_valid(
    warehouse: Warehouse,
    marts: Sequence[Table] = MARTS,
    rows: Callable[[Table, Reader], DataFrame] = rows_from_clean,
    now: datetime | None = None,
) -> DataFrame:
    """Rebuild the marts, keeping the previous version of any mart with a constraint violation.

    Returns one row per mart and rule with the number of ``violations`` and a ``published`` flag.
    Rejected rows are written to ``<mart>_refused``.
    """
    spark, reports = warehouse.spark, []
    write_results = _write_marts(warehouse, marts, rows, now)
    for mart in marts:
        valid, rejected = write_results[mart.name]
        is_valid = not rejected.parts
        warehouse.replace(rejected_table_name(mart), rejected)
        if is_valid:
            warehouse.replace(mart.name, valid)
        violations_df = count_violations(
            union_by_name([valid.read(spark), rejected.read(spark)]), mart
        )
        reports.append(
            violations_df.select(
                F.lit(mart.name).alias("mart"),
                "*",
                F.lit(int(is_valid)).alias("published"),
            )
        )
    return union_by_name(reports)


def _write_marts(
    warehouse: Warehouse,
    marts: Sequence[Table],
    rows: Callable[[Table, Reader], DataFrame],
    now: datetime | None,
) -> dict[str, ValidatedRows]:
    updated_at = run_timestamp(now)

    def write_mart(mart: Table) -> ValidatedRows:
        mart_df = rows(mart, warehouse.read).withColumn("updated_at", updated_at)
        return write_validated(warehouse, mart, mart_df)

    return run_concurrently(
        warehouse.spark, {mart.name: partial(write_mart, mart) for mart in marts}
    )


def report_order(mart: Table) -> list[Column]:
    """Return a mart's report sort order. Priorities sort as strings, descending: MED, LOW, HIGH."""
    if mart == SALES_MART:
        return [F.asc("periode"), F.asc("class"), F.asc("model")]
    tie_breakers = [F.asc("vin"), F.asc("customer_name"), F.asc("address")]
    return [
        F.asc("periode"),
        F.desc("priority"),
        F.desc("count_service"),
        *tie_breakers,
    ]


def read_mart(warehouse: Warehouse, mart: Table) -> DataFrame:
    """Read a published mart in report order, since Parquet reads do not guarantee row order."""
    return warehouse.read(mart.name).orderBy(report_order(mart))


def preview_marts(warehouse: Warehouse, num_rows: int = 10) -> DataFrame:
    """Union the first ``num_rows`` rows of each published mart, filling missing columns with nulls."""
    preview_df = union_by_name(
        read_mart(warehouse, mart)
        .limit(num_rows)
        .select(F.lit(mart.name).alias("mart"), *mart.columns)
        for mart in MARTS
    )
    # One sort order works for both marts because the other mart's columns are null within each partition.
    window = Window.partitionBy("mart").orderBy(
        [column for mart in MARTS for column in report_order(mart)]
    )
    return preview_df.select(
        "mart", F.row_number().over(window).alias("row_no"), *preview_df.columns[1:]
    )


def refresh_latest_address_mart(
    warehouse: Warehouse, now: datetime | None = None
) -> None:
    """Rebuild the latest-address after-sales mart, whose counts are not inflated by join fan-out."""
    read = warehouse.read
    activity_df = service.build_activity_at_latest_address(
        read("after_sales_raw"), read("customers_raw"), read("customer_addresses_raw")
    )
    warehouse.replace(
        LATEST_ADDRESS_MART, activity_df.withColumn("updated_at", run_timestamp(now))
    )


def export_worklist(warehouse: Warehouse) -> None:
    """Publish the yearly service worklists. Reading the files in name order preserves list order."""
    worklist_df = service.build_worklist(warehouse.read("after_sales_raw"))
    warehouse.replace(WORKLIST, worklist_df.orderBy("periode", "list_no"))
