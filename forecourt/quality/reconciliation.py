"""Reconciliation of mart metrics against the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import month_label, month_start, year_label
from forecourt.functions.numbers import sum_or_zero
from forecourt.operators.joins import lookup_join
from forecourt.plans.sales import count_sales_per_vehicle, deduplicate_sales
from forecourt.plans.service import count_yearly_services
from forecourt.rules import DUPLICATE_KEY, STRICT, service_priority


def reconcile_revenue(sales: DataFrame) -> DataFrame:
    """Split monthly gross revenue into duplicates, sales missing a model or date, and the mart total."""
    sale_groups = (
        sales.withColumn("price", STRICT.price())
        .groupBy(*DUPLICATE_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.count("price").alias("priced"),
            F.sum("price").alias("total"),
        )
    )
    row_count, total = F.col("rows"), F.col("total")
    is_duplicate = row_count > 1
    has_model_and_date = F.isnotnull("model") & F.isnotnull("invoice_date")
    return (
        sale_groups.groupBy(month_start("invoice_date").alias("periode"))
        .agg(
            F.sum(row_count).alias("sale_rows"),
            F.sum(row_count - F.col("priced")).alias("unpriced_rows"),
            sum_or_zero(F.when(is_duplicate, row_count)).alias("duplicate_rows"),
            sum_or_zero(total).alias("gross_total"),
            sum_or_zero(F.when(is_duplicate, total)).alias("duplicate_total"),
            sum_or_zero(F.when(~is_duplicate & ~has_model_and_date, total)).alias(
                "unassigned_total"
            ),
            sum_or_zero(F.when(~is_duplicate & has_model_and_date, total)).alias(
                "mart_total"
            ),
        )
        .withColumn("periode", F.coalesce(month_label("periode"), F.lit("unknown")))
    )


def compute_recoverable_revenue(sales: DataFrame) -> DataFrame:
    """Compute the monthly revenue gained by keeping one row per vehicle instead of dropping all duplicates."""
    sale_groups = (
        deduplicate_sales(sales.dropna(subset=["model", "invoice_date"]))
        .groupBy(*DUPLICATE_KEY)
        .agg(
            F.sum("entries").alias("entries"),
            F.count("*").alias("units"),
            F.sum("price").alias("total"),
        )
    )
    is_duplicate = F.col("entries") > 1
    return (
        sale_groups.groupBy(month_start("invoice_date").alias("periode"))
        .agg(
            sum_or_zero(F.when(~is_duplicate, F.col("total"))).alias("mart_total"),
            sum_or_zero(F.when(is_duplicate, F.col("units"))).alias(
                "recoverable_units"
            ),
            sum_or_zero(F.when(is_duplicate, F.col("total"))).alias(
                "recoverable_total"
            ),
        )
        .withColumn("periode", month_label("periode"))
    )


def find_inflated_counts(
    tickets: DataFrame, sales: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Find yearly service counts per vehicle that the mart inflates through join fan-out on sales or addresses."""
    valid_tickets = tickets.dropna(subset=["service_ticket", "vin", "service_date"])
    address_counts = addresses.groupBy("customer_id").agg(
        F.count("*").alias("address_rows")
    )
    service_counts = lookup_join(
        count_yearly_services(valid_tickets, ["vin", "customer_id"]),
        address_counts,
        ["customer_id"],
        skew_from=tickets,
    )
    address_join_rows = F.col("count_service") * F.coalesce("address_rows", F.lit(1))
    sale_factor = F.coalesce("sale_rows", F.lit(1))
    return (
        service_counts.groupBy("year", "vin")
        .agg(
            F.sum("count_service").alias("ticket_rows"),
            F.sum(address_join_rows).alias("per_address"),
        )
        .join(count_sales_per_vehicle(sales), "vin", "left")
        .select(
            year_label(F.col("year")).alias("periode"),
            "vin",
            "ticket_rows",
            service_priority("ticket_rows").alias("true_priority"),
            sale_factor.alias("sale_factor"),
            (sale_factor * F.col("per_address")).alias("mart_count"),
        )
        .filter(F.col("mart_count") > F.col("ticket_rows"))
    )
