"""Yearly service counts per vehicle for the after-sales mart and related tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import year_label
from forecourt.functions.text import empty_to_null
from forecourt.operators.joins import fan_out, lookup_join
from forecourt.operators.ordering import add_row_number
from forecourt.operators.rows import sum_by
from forecourt.plans.addresses import (
    ADDRESS_PARTS,
    format_address,
    get_latest_addresses,
)
from forecourt.plans.cleaning import clean_addresses
from forecourt.plans.sales import count_sales_per_vehicle
from forecourt.rules import STRICT, CleaningRules, service_priority
from forecourt.schemas import ACTIVITY_MART

NO_ADDRESS = "No address on file"


def count_yearly_services(
    tickets: DataFrame, group_keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Count non-null ticket numbers as ``count_service``, by service ``year`` and ``group_keys``."""
    return tickets.groupBy(F.year("service_date").alias("year"), *group_keys).agg(
        F.count("service_ticket").alias("count_service"), *extra_aggs
    )


def _add_period_and_priority(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "periode": year_label(F.col("year")),
            "count_service": F.col("count_service").cast("int"),
            "priority": service_priority(),
        }
    )


def _filter_complete_tickets(tickets: DataFrame) -> DataFrame:
    return tickets.dropna(subset=["vin", "service_date"])


def select_customer_names(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name")
    )


def build_activity_from_clean(
    tickets: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    rules: CleaningRules = STRICT,
) -> DataFrame:
    """Build the after-sales mart from the clean tables. Constraints are not checked here.

    A vehicle gets one row per distinct address of the ticket's customer, and an address that is
    stored twice doubles the count. ``build_activity_at_latest_address`` avoids both effects.
    """
    return _build_activity(
        count_yearly_services(tickets, ["vin", "customer_id"]),
        customers,
        addresses,
        tickets,
        rules,
    )


def build_activity_from_raw(
    tickets: DataFrame, sales: DataFrame, customers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Build the ``build_activity_from_clean`` result from raw tables, without fanning out tickets per sale."""
    counts = count_yearly_services(tickets, ["vin", "customer_id"])
    counts = lookup_join(
        counts, count_sales_per_vehicle(sales), ["vin"], skew_from=tickets
    )
    weighted_count = F.col("count_service") * F.coalesce("sale_rows", F.lit(1))
    counts = counts.withColumn("count_service", weighted_count).drop("sale_rows")
    return _build_activity(
        counts, customers, clean_addresses(addresses), tickets, STRICT
    )


def _build_activity(
    counts: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    tickets: DataFrame,
    rules: CleaningRules,
) -> DataFrame:
    """Build the mart from pre-aggregated tickets and addresses, multiplying counts to avoid join explosion."""
    customer_addresses = addresses.select("customer_id", *ADDRESS_PARTS)
    customer_names = select_customer_names(customers)
    joined_df = fan_out(
        counts,
        customer_addresses,
        "customer_id",
        skew_from=tickets,
        count_as="copies",
        details=customer_names,
    )
    weighted_count = F.col("count_service") * F.coalesce("copies", F.lit(1))
    totals = _sum_yearly_counts(
        joined_df,
        ["vin", "customer_name", *ADDRESS_PARTS],
        weighted_count,
        rules.folds_text,
    )
    return (
        _add_period_and_priority(totals)
        .withColumn("address", format_address())
        .select(ACTIVITY_MART.columns)
    )


def _sum_yearly_counts(
    df: DataFrame, string_keys: list[str], count: Column, fold_text: bool
) -> DataFrame:
    """Sum the non-nullable ``count`` as ``count_service``, by ``year`` and ``string_keys``.

    Each decade's yearly sums are packed into one row to avoid shuffling the long strings once per year.
    This is not possible with case and accent folding, where each year selects its own spelling.
    """
    if fold_text:
        return sum_by(
            df, ["year"], string_keys, F.sum(count).alias("count_service"), fold_text
        )
    year_offset = F.coalesce(F.pmod("year", F.lit(10)), F.lit(0))
    yearly_sums = F.array(
        *(F.sum(F.when(year_offset == n, count)) for n in range(10))
    ).alias("sums")
    return (
        sum_by(
            df,
            [(F.col("year") - year_offset).alias("decade")],
            string_keys,
            yearly_sums,
            fold_text,
        )
        .select(
            "decade", *string_keys, F.posexplode("sums").alias("digit", "count_service")
        )
        .filter(F.isnotnull("count_service"))
        .select(
            (F.col("decade") + F.col("digit")).alias("year"),
            *string_keys,
            "count_service",
        )
    )


def build_activity_at_latest_address(
    tickets: DataFrame, customers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Build the after-sales mart using each customer's latest address, counting each raw ticket once."""
    latest_addresses = clean_addresses(get_latest_addresses(addresses)).select(
        "customer_id", empty_to_null(format_address()).alias("address")
    )
    contacts = select_customer_names(customers).join(
        latest_addresses, "customer_id", "full"
    )
    counts = _add_period_and_priority(
        count_yearly_services(_filter_complete_tickets(tickets), ["vin", "customer_id"])
    )
    return lookup_join(counts, contacts, ["customer_id"], skew_from=tickets).select(
        "periode",
        "vin",
        "customer_id",
        "customer_name",
        F.coalesce("address", F.lit(NO_ADDRESS)).alias("address"),
        "count_service",
        "priority",
    )


def compute_vehicle_priorities(tickets: DataFrame) -> DataFrame:
    """Compute each vehicle's service count and priority per year."""
    counts = _add_period_and_priority(
        count_yearly_services(_filter_complete_tickets(tickets), ["vin"])
    )
    return counts.select("periode", "vin", "count_service", "priority")


def build_worklist(tickets: DataFrame) -> DataFrame:
    """Rank all vehicles within each year by service count, then last visit date, both descending."""
    counts = count_yearly_services(
        _filter_complete_tickets(tickets),
        ["vin"],
        F.max("service_date").alias("last_visit"),
    )
    # Priority increases with the service count, so this also sorts by priority.
    order_by = [F.desc("count_service"), F.desc("last_visit"), "vin"]
    ranked_df = _add_period_and_priority(
        add_row_number(counts, ["year"], order_by, "list_no")
    )
    return ranked_df.select(
        "periode", "vin", "count_service", "priority", "last_visit", "list_no"
    )
