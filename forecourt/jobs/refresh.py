"""End-to-end refresh jobs and post-refresh audits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import sum_or_zero
from forecourt.jobs.clean_layer import (
    CLEAN_TABLES,
    refresh_clean_layer,
    refresh_quality_reports,
    write_clean_layer,
)
from forecourt.jobs.landing import land_files
from forecourt.jobs.marts import CLEAN_INPUTS, MARTS, refresh_marts, rows_from_clean
from forecourt.jobs.steps import publish_tables, run_step, run_concurrently
from forecourt.operators.rows import union_by_name
from forecourt.rules import STRICT, CleaningRules
from forecourt.schemas import Table
from forecourt.sources.warehouse import Warehouse, WriteResult

DERIVED_TABLES = (*CLEAN_TABLES, *(mart.name for mart in MARTS))


def refresh_datamart(
    warehouse: Warehouse,
    now: datetime | None = None,
    *,
    marts: Sequence[Table] = MARTS,
    rules: CleaningRules = STRICT,
) -> None:
    """Rebuild the marts' upstream clean tables, then the marts."""
    input_tables = [name for mart in marts for name in CLEAN_INPUTS[mart]]
    run_step("clean_layer", lambda: refresh_clean_layer(warehouse, rules, input_tables))
    run_step(
        "marts",
        lambda: refresh_marts(
            warehouse, marts, partial(rows_from_clean, rules=rules), now
        ),
    )


def run_full_refresh(
    warehouse: Warehouse, folder: str, now: datetime | None = None
) -> DataFrame:
    """Ingest the address files, rebuild the clean layer, quality reports and marts, and audit the result.

    A failure raises ``StepFailedError`` and skips all downstream steps. Every step is safe to retry,
    so rerun the job to recover. Returns the ``control_totals``.
    """
    *other_tables, address_table = CLEAN_TABLES

    def ingest_and_clean_addresses() -> dict[str, WriteResult]:
        land_files(warehouse, folder, now=now)
        return write_clean_layer(warehouse, STRICT, [address_table])

    # Only the address table depends on ingestion, but no clean table is published until it succeeds.
    steps = {
        "landing": ingest_and_clean_addresses,
        "clean_layer": lambda: write_clean_layer(warehouse, STRICT, other_tables),
    }
    write_results = run_concurrently(warehouse.spark, steps)
    publish_tables(warehouse, write_results["landing"] | write_results["clean_layer"])
    downstream_steps = {
        "quality_reports": lambda: refresh_quality_reports(warehouse),
        "marts": lambda: refresh_marts(warehouse, now=now),
    }
    run_concurrently(warehouse.spark, downstream_steps)
    return control_totals(warehouse)


def count_rows(
    warehouse: Warehouse, tables: Sequence[str] = DERIVED_TABLES
) -> DataFrame:
    """Return each table's row count in a ``rows`` column. Raises if a table is missing."""
    return union_by_name(
        warehouse.read(name).select(
            F.lit(name).alias("table_name"), F.count("*").alias("rows")
        )
        for name in tables
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each refreshed table's row count and a control total that reflects its transformation rules."""
    total_exprs = {
        "customer_addresses_raw": F.count_distinct("city"),
        "customers_clean": F.count("dob"),
        "sales_clean": sum_or_zero("is_duplicate_flag"),
        "after_sales_clean": sum_or_zero("is_orphan_vin"),
        "customer_addresses_clean": F.count_distinct("city"),
        "dm_sales_summary": sum_or_zero("total"),
        "dm_aftersales_activity": sum_or_zero("count_service"),
    }
    return union_by_name(
        warehouse.read(name).select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total_expr.alias("control_total"),
        )
        for name, total_expr in total_exprs.items()
    )
