"""Approximate queries on the tables in ``data_dir``; summaries are written to a shallow clone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.estimates import sketches, summaries
from forecourt.sources.warehouse import read_tables, shallow_clone


def approx_serviced_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct serviced vehicles and customers per month, per year and overall."""
    warehouse = shallow_clone(spark, data_dir)
    summaries.refresh_service_sketches(warehouse)
    return summaries.estimate_service_counts(warehouse)


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serviced VINs that were never sold; may miss a few, but never returns a sold VIN."""
    warehouse = shallow_clone(spark, data_dir)
    summaries.refresh_sold_vin_filter(warehouse)
    return summaries.screen_for_orphans(warehouse, warehouse.read("after_sales_raw"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per model and year, to check whether the price classes still fit."""
    return sketches.estimate_price_quantiles(*read_tables(spark, data_dir, "sales_raw"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the service tickets, such as fleet accounts and placeholder VINs."""
    return sketches.find_hot_keys(
        *read_tables(spark, data_dir, "after_sales_raw"), ["customer_id", "vin"]
    )
