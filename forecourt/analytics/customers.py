"""Customer-level reports. Each table is aggregated by customer before it is joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import year_label
from forecourt.functions.text import normalize_place_name
from forecourt.operators.ordering import top_n_per_group
from forecourt.plans.addresses import get_latest_addresses, place_or_unknown
from forecourt.plans.cleaning import clean_customers
from forecourt.plans.service import select_customer_names, count_yearly_services
from forecourt.rules import DUPLICATE_KEY, STRICT


def build_customer_overview(
    customers: DataFrame, sales: DataFrame, tickets: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return each customer's cleaned details, purchases, service visits, last activity and current city."""
    sales_by_key = sales.groupBy(*DUPLICATE_KEY).agg(
        F.count("*").alias("copies"), F.max(STRICT.price()).alias("price")
    )
    is_unique_sale = F.col("copies") == 1
    purchase_stats = sales_by_key.groupBy(F.col("customer_id").alias("id")).agg(
        F.count_if(is_unique_sale).alias("purchases"),
        F.sum(F.when(~is_unique_sale, F.col("copies"))).alias("flagged_sales"),
        F.sum(F.when(is_unique_sale, F.col("price"))).alias("revenue"),
        F.max("invoice_date").alias("last_invoice"),
    )
    service_stats = tickets.groupBy(F.col("customer_id").alias("id")).agg(
        F.count("service_ticket").alias("service_count"),
        F.max("service_date").alias("last_visit"),
    )
    cities = get_latest_addresses(addresses, parts=("city",)).select(
        F.col("customer_id").alias("id"), "city"
    )
    metric_columns = ["purchases", "flagged_sales", "revenue", "service_count"]
    return (
        clean_customers(customers)
        .join(purchase_stats, "id", "left")
        .join(service_stats, "id", "left")
        .join(cities, "id", "left")
        .fillna(0, metric_columns)
        .select(
            "id",
            "name",
            "dob",
            "customer_type",
            *metric_columns,
            F.greatest("last_invoice", "last_visit").alias("last_activity"),
            normalize_place_name("city").alias("city"),
        )
    )


def rank_customers_by_service_count(
    tickets: DataFrame, customers: DataFrame, addresses: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top customers by service ticket count for each year and current province."""
    visits = tickets.dropna(subset=["service_ticket", "customer_id", "service_date"])
    yearly_counts = count_yearly_services(
        visits, ["customer_id"], F.count_distinct("vin").alias("vehicles")
    )
    provinces = get_latest_addresses(addresses, parts=("province",)).select(
        "customer_id", "province"
    )
    enriched_counts = (
        yearly_counts.join(provinces, "customer_id", "left")
        .join(select_customer_names(customers), "customer_id", "left")
        .withColumn("province", place_or_unknown("province"))
    )
    order_by = [F.desc("count_service"), "customer_id"]
    return top_n_per_group(
        enriched_counts, ["year", "province"], order_by, top_n, "rank_no"
    ).select(
        year_label(F.col("year")).alias("periode"),
        "province",
        "rank_no",
        "customer_id",
        "customer_name",
        "count_service",
        "vehicles",
    )
