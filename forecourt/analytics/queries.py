"""Entry points that run the business reports on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import customers, sales, vehicles
from forecourt.sources.warehouse import read_tables


def sales_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units for every combination of year, price class and model, with subtotals."""
    return sales.revenue_cube(*read_tables(spark, data_dir, "sales_raw"))


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per model with prior-month, prior-year and year-to-date totals."""
    return sales.revenue_trend(*read_tables(spark, data_dir, "sales_raw"))


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue by the buyer's province and city as of the invoice date."""
    return sales.revenue_by_region(
        *read_tables(spark, data_dir, "sales_raw", "customer_addresses_raw")
    )


def buyer_age_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by customer type, age group and price class."""
    return sales.revenue_by_age(
        *read_tables(spark, data_dir, "sales_raw", "customers_raw")
    )


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with details, purchases, visits and current city."""
    tables = ("customers_raw", "sales_raw", "after_sales_raw", "customer_addresses_raw")
    return customers.build_customer_overview(*read_tables(spark, data_dir, *tables))


def top_service_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the most service tickets in each province and year."""
    tables = ("after_sales_raw", "customers_raw", "customer_addresses_raw")
    return customers.rank_customers_by_service_count(
        *read_tables(spark, data_dir, *tables)
    )


def vehicle_service_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register of all sold or serviced vehicles."""
    return vehicles.build_vehicle_register(
        *read_tables(spark, data_dir, "sales_raw", "after_sales_raw")
    )


def priority_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles by year-over-year service priority transition."""
    return vehicles.priority_transitions(
        *read_tables(spark, data_dir, "after_sales_raw")
    )


def service_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service retention by monthly sales cohort and year of ownership."""
    return vehicles.retention_cohorts(
        *read_tables(spark, data_dir, "sales_raw", "after_sales_raw")
    )
