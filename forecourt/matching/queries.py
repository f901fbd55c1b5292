"""Data repair and record linkage queries over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.matching import birth_dates, customers, places, prices, vins
from forecourt.sources.warehouse import read_tables


def dob_free_form_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-form birth dates, preferring day-first order."""
    return birth_dates.parse_free_form_birth_dates(
        *read_tables(spark, data_dir, "customers_raw")
    )


def price_text_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prices that contain a currency, cents, unit words or an exponent."""
    return prices.repair_prices(*read_tables(spark, data_dir, "sales_raw"))


def orphan_vin_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match mistyped VINs on service tickets to sold vehicles."""
    return vins.repair_orphan_vins(
        *read_tables(spark, data_dir, "after_sales_raw", "sales_raw")
    )


def place_dictionary_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise cities and provinces against the reference list and flag invalid pairs."""
    return places.standardise_places(
        *read_tables(spark, data_dir, "customer_addresses_raw", "place_names")
    )


def city_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a reference city for each misspelt city name."""
    return places.suggest_cities(
        *read_tables(spark, data_dir, "customer_addresses_raw", "place_names")
    )


def customer_vehicle_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers who share vehicles."""
    return customers.build_vehicle_networks(
        *read_tables(spark, data_dir, "sales_raw", "after_sales_raw")
    )
