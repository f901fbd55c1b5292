"""Data quality reports on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.quality import (
    duplicates,
    feed,
    findings,
    folding,
    integrity,
    profiling,
    reconciliation,
    timeliness,
)
from forecourt.quality.rule_differences import count_customer_types, compare_rule_sets
from forecourt.schemas import RAW_LAYER
from forecourt.sources.warehouse import Warehouse, read_tables


def _read_raw_layer(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return {table.name: warehouse.read(table.name) for table in RAW_LAYER}


def address_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's name and header, and count its records."""
    return feed.check_headers(
        *read_tables(spark, data_dir, "address_files", "address_file_records")
    )


def address_feed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which daily address files are missing, late, invalid or not yet loaded."""
    table_names = ("address_files", "address_file_records", "customer_addresses_raw")
    return feed.build_feed_calendar(*read_tables(spark, data_dir, *table_names))


def address_reload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how reloading each delivered file would change its stored rows."""
    table_names = ("address_files", "address_file_records", "customer_addresses_raw")
    return feed.preview_reload(*read_tables(spark, data_dir, *table_names))


def duplicate_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales flagged as suspected duplicates."""
    return findings.find_duplicate_sales(*read_tables(spark, data_dir, "sales_raw"))


def orphan_tickets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service tickets whose VIN has no matching sale."""
    return findings.find_orphan_tickets(
        *read_tables(spark, data_dir, "after_sales_raw", "sales_raw")
    )


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return birth dates and prices that even the lenient rules set to null, with the rejection reason."""
    return findings.rejected_values(
        *read_tables(spark, data_dir, "customers_raw", "sales_raw")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that are non-positive or far from the median for their model and year."""
    return findings.find_price_outliers(*read_tables(spark, data_dir, "sales_raw"))


def ticket_sale_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service tickets that predate the vehicle's sale or differ from it in customer or model."""
    return findings.find_ticket_mismatches(
        *read_tables(spark, data_dir, "after_sales_raw", "sales_raw")
    )


def duplicate_group_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify groups of suspected duplicates as double entries or multi-vehicle orders."""
    return duplicates.classify_duplicate_groups(
        *read_tables(spark, data_dir, "sales_raw")
    )


def near_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate sales, allowing for dates a few days apart and model spelling variants."""
    return duplicates.find_near_duplicates(*read_tables(spark, data_dir, "sales_raw"))


def sales_duplicates_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate sales using both exact and case- and accent-insensitive matching."""
    return folding.flag_folded_duplicates(*read_tables(spark, data_dir, "sales_raw"))


def orphan_flag_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which serviced VINs match a sale when case and accents are ignored."""
    return folding.flag_folded_orphans(
        *read_tables(spark, data_dir, "after_sales_raw", "sales_raw")
    )


def cleaning_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all values that differ between the strict and lenient rules."""
    return compare_rule_sets(*_read_raw_layer(spark, data_dir).values())


def customer_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies and individuals under the strict and lenient rules."""
    return count_customer_types(*read_tables(spark, data_dir, "customers_raw"))


def overlooked_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that the marts misclassify as individuals because of their name format."""
    return findings.find_misclassified_companies(
        *read_tables(spark, data_dir, "customers_raw")
    )


def entry_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the delay between event date and entry date for sales and tickets."""
    return timeliness.summarise_entry_delays(
        *read_tables(spark, data_dir, "sales_raw", "after_sales_raw")
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the raw tables."""
    return integrity.find_key_violations(_read_raw_layer(spark, data_dir))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with no match or multiple matches for each relationship between the raw tables."""
    return integrity.check_referential_integrity(
        *_read_raw_layer(spark, data_dir).values()
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, cardinality, skew and max length for every raw column."""
    return profiling.profile_columns(_read_raw_layer(spark, data_dir))


def value_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of birth dates, prices and VINs."""
    manual_entry_columns = {
        "customers_raw": ["dob"],
        "sales_raw": ["price", "vin"],
        "after_sales_raw": ["vin"],
    }
    warehouse = Warehouse(spark, data_dir)
    return profiling.profile_formats(
        {
            name: warehouse.read(name).select(columns)
            for name, columns in manual_entry_columns.items()
        }
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly raw revenue with the sales mart."""
    return reconciliation.reconcile_revenue(*read_tables(spark, data_dir, "sales_raw"))


def recoverable_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue from valid sales that the mart loses by dropping all suspected duplicates."""
    return reconciliation.compute_recoverable_revenue(
        *read_tables(spark, data_dir, "sales_raw")
    )


def service_count_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose service count is overstated in the after-sales mart."""
    table_names = ("after_sales_raw", "sales_raw", "customer_addresses_raw")
    return reconciliation.find_inflated_counts(
        *read_tables(spark, data_dir, *table_names)
    )
