"""Entry points that fit and apply each model using the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.learning.double_entries import score_duplicate_groups
from forecourt.learning.prices import impute_prices
from forecourt.learning.sales_volume import forecast_units
from forecourt.learning.segments import segment_customers
from forecourt.learning.service_demand import forecast_visits
from forecourt.sources.warehouse import read_tables


def duplicate_sale_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each candidate duplicate group's double-entry probability from manual review labels."""
    table_names = ("sales_raw", "customers_raw", "duplicate_reviews")
    return score_duplicate_groups(*read_tables(spark, data_dir, *table_names))


def price_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sale prices to impute missing or unparseable values."""
    return impute_prices(*read_tables(spark, data_dir, "sales_raw"))


def service_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's predicted visits and priority alongside its actual visits in the latest year."""
    table_names = ("after_sales_raw", "sales_raw", "customers_raw")
    return forecast_visits(*read_tables(spark, data_dir, *table_names))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a year-ahead forecast of monthly units per model alongside the latest year's actuals."""
    return forecast_units(*read_tables(spark, data_dir, "sales_raw"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase and service behaviour."""
    table_names = ("customers_raw", "sales_raw", "after_sales_raw")
    return segment_customers(*read_tables(spark, data_dir, *table_names))
