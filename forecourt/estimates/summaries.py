"""Persist sketches and Bloom filters, and query them without scanning their source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.estimates.sketches import (
    build_monthly_service_sketches,
    estimate_service_counts_by_period,
)
from forecourt.operators.bloom import build_bloom_filter, filter_definitely_absent
from forecourt.sources.warehouse import Warehouse

SERVICE_SKETCHES = "service_sketches"
SOLD_VIN_FILTER = "sold_vin_filter"


def refresh_service_sketches(warehouse: Warehouse) -> None:
    """Store bounded-size sketches for each month of service tickets."""
    warehouse.replace(
        SERVICE_SKETCHES,
        build_monthly_service_sketches(warehouse.read("after_sales_raw")),
    )


def estimate_service_counts(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct vehicles and customers per period using only the stored sketches."""
    return estimate_service_counts_by_period(warehouse.read(SERVICE_SKETCHES))


def refresh_sold_vin_filter(warehouse: Warehouse) -> None:
    """Store a Bloom filter of the sold VINs, using less than two bytes per VIN."""
    warehouse.replace(
        SOLD_VIN_FILTER, build_bloom_filter(warehouse.read("sales_raw"), "vin")
    )


def screen_for_orphans(warehouse: Warehouse, tickets: DataFrame) -> DataFrame:
    """Find definitely unsold ticket VINs using only the stored Bloom filter; false positives hide a few."""
    serviced_vins = (
        tickets.dropna(subset="vin")
        .groupBy("vin")
        .agg(F.count("*").alias("ticket_rows"))
    )
    return filter_definitely_absent(
        serviced_vins, "vin", warehouse.read(SOLD_VIN_FILTER)
    )
