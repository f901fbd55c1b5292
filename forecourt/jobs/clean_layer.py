"""Rebuild the clean layer and its data quality reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.errors import ConstraintError
from forecourt.jobs.steps import (
    publish_tables,
    replace_tables,
    write_tables_concurrently,
)
from forecourt.operators.rows import union_by_name
from forecourt.operators.skew import with_accurate_size
from forecourt.plans.cleaning import (
    clean_addresses,
    clean_customers,
    clean_sales,
    clean_tickets,
    find_unparseable_prices,
)
from forecourt.quality import findings
from forecourt.rules import DUPLICATE_KEY, LENIENT, STRICT, CleaningRules
from forecourt.sources.warehouse import Warehouse, WriteResult

CLEAN_TABLES = (
    "customers_clean",
    "sales_clean",
    "after_sales_clean",
    "customer_addresses_clean",
)
UNREADABLE_PRICES = "sales_unreadable_prices"


def refresh_clean_layer(
    warehouse: Warehouse,
    rules: CleaningRules = STRICT,
    tables: Sequence[str] = CLEAN_TABLES,
    *,
    fail_on_unreadable_price: bool = False,
) -> None:
    """Rebuild clean tables from the raw tables, publishing only if every write succeeds.

    Sales with an unparseable price get a null price and are also copied to a quarantine table. If
    ``fail_on_unreadable_price`` is set, they raise ``ConstraintError`` instead.
    """
    if fail_on_unreadable_price and "sales_clean" in tables:
        if sale := find_unparseable_prices(warehouse.read("sales_raw"), rules).first():
            raise ConstraintError(
                f"the sale of {sale.vin} has the unreadable price {sale.price!r}"
            )
    publish_tables(warehouse, write_clean_layer(warehouse, rules, tables))


def write_clean_layer(
    warehouse: Warehouse, rules: CleaningRules, tables: Sequence[str]
) -> dict[str, WriteResult]:
    """Write the clean tables and their quarantine tables without publishing them."""
    read = warehouse.read
    plans = {
        "customers_clean": lambda: clean_customers(read("customers_raw"), rules),
        "sales_clean": lambda: clean_sales(read("sales_raw"), rules),
        "after_sales_clean": lambda: clean_tickets(
            read("after_sales_raw"), read("sales_raw"), rules
        ),
        "customer_addresses_clean": lambda: clean_addresses(
            read("customer_addresses_raw"), rules
        ),
    }
    selected_plans = {name: plans[name] for name in tables}
    if "sales_clean" in selected_plans:
        selected_plans[UNREADABLE_PRICES] = lambda: find_unparseable_prices(
            read("sales_raw"), rules
        )
    return write_tables_concurrently(warehouse, selected_plans)


def refresh_quality_reports(
    warehouse: Warehouse,
    rules: CleaningRules = LENIENT,
    cleaned_by: CleaningRules = STRICT,
) -> None:
    """Publish reports of suspected duplicates, orphans and rejected values. Run after cleaning.

    Reuses the clean tables' duplicate and orphan flags, whichever rules (``cleaned_by``) produced them.
    """
    read = warehouse.read
    sales = read("sales_raw")

    def build_duplicate_report() -> DataFrame:
        flagged = read("sales_clean").filter(F.col("is_duplicate_flag") == 1)
        if rules == cleaned_by:
            return flagged.select(findings.SALE_REPORT_COLUMNS)
        # Price parsing depends on the rules, and only the raw rows have the original strings.
        return findings.find_duplicate_sales(
            sales, rules, with_accurate_size(flagged.select(*DUPLICATE_KEY).distinct())
        )

    def build_orphan_report() -> DataFrame:
        is_orphan = F.col("is_orphan_vin") == 1
        if rules.joins_sales != cleaned_by.joins_sales:
            null_is_orphan = (
                rules.joins_sales or sales.filter(F.isnull("vin")).isEmpty()
            )
            is_orphan = (
                is_orphan | F.isnull("vin")
                if null_is_orphan
                else is_orphan & F.isnotnull("vin")
            )
        return (
            read("after_sales_clean")
            .filter(is_orphan)
            .select(findings.TICKET_REPORT_COLUMNS)
        )

    reports = {
        "duplicate_sales_report": build_duplicate_report,
        "orphan_tickets_report": build_orphan_report,
        "rejected_values": lambda: findings.rejected_values(
            read("customers_raw"), sales, rules
        ),
    }
    replace_tables(warehouse, reports)


def clean_layer_metrics(warehouse: Warehouse) -> DataFrame:
    """Count rows, customers by type, duplicates and orphans in the published clean tables."""
    metrics: dict[str, dict[str, Column]] = {
        "customers_clean": {
            customer_type: F.col("customer_type") == customer_type
            for customer_type in ("COMPANY", "INDIVIDUAL")
        },
        "sales_clean": {"duplicates": F.col("is_duplicate_flag") == 1},
        "after_sales_clean": {"orphans": F.col("is_orphan_vin") == 1},
        "customer_addresses_clean": {},
    }
    return union_by_name(
        warehouse.read(table)
        .select(
            F.lit(table).alias("table_name"),
            F.count("*").alias("rows"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
        .unpivot("table_name", None, "metric", "row_count")
        for table, conditions in metrics.items()
    )
