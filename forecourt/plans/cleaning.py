"""Build the four clean tables. Suspect rows are flagged, never removed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import flag
from forecourt.operators.duplicates import flag_duplicates
from forecourt.operators.joins import fan_out, lookup_join, flag_matches
from forecourt.rules import DUPLICATE_KEY, STRICT, CleaningRules
from forecourt.schemas import ADDRESS_FILE, SALES_RAW, TICKETS_RAW


def clean_customers(customers: DataFrame, rules: CleaningRules = STRICT) -> DataFrame:
    """Parse birth dates, setting invalid and placeholder values to null, and add ``customer_type``."""
    return customers.select(
        "id",
        "name",
        rules.birth_date().alias("dob"),
        rules.customer_type().alias("customer_type"),
        "created_at",
    )


def clean_sales(
    sales: DataFrame, rules: CleaningRules = STRICT, key: Sequence[str] = DUPLICATE_KEY
) -> DataFrame:
    """Parse prices and flag every sale that has a duplicate ``key``."""
    if rules.folds_text:
        string_keys = [name for name in key if name in SALES_RAW.widths]
        sales = sales.withColumns(
            {f"folded_{name}": rules.compared(name) for name in string_keys}
        )
        key = [f"folded_{name}" if name in string_keys else name for name in key]
    return flag_duplicates(sales, key, "is_duplicate_flag").select(
        "vin",
        "customer_id",
        "model",
        "invoice_date",
        rules.price().alias("price"),
        "is_duplicate_flag",
        "created_at",
    )


def find_unparseable_prices(sales: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the raw sales whose price is non-null but cannot be parsed under ``rules``."""
    return sales.filter(F.isnotnull("price") & rules.price().isNull())


def clean_tickets(
    tickets: DataFrame, sales: DataFrame, rules: CleaningRules = STRICT
) -> DataFrame:
    """Flag the service tickets whose VIN has no matching sale."""
    join_key = "vin"
    if rules.folds_text:
        tickets, join_key = (
            tickets.withColumn("folded_vin", rules.compared("vin")),
            "folded_vin",
        )
    sold_vins = sales.select(rules.compared("vin").alias(join_key))
    is_orphan = flag(F.isnull("is_sold")).alias("is_orphan_vin")
    *detail_columns, created_at = TICKETS_RAW.columns
    if rules.joins_sales:
        joined_df = flag_matches(
            tickets, sold_vins, "is_sold", partial(fan_out, key=join_key)
        )
        return joined_df.select(*detail_columns, is_orphan, created_at)

    def join_distinct_vins(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return lookup_join(df, lookup_df.distinct(), [join_key], nulls_match=True)

    return flag_matches(tickets, sold_vins, "is_sold", join_distinct_vins).select(
        *detail_columns, created_at, is_orphan
    )


def clean_addresses(addresses: DataFrame, rules: CleaningRules = STRICT) -> DataFrame:
    """Standardise place names and drop lineage columns, unless ``rules`` leaves addresses unchanged."""
    if rules.unlisted_place_case is None:
        return addresses
    place_exprs = {"city": rules.place("city"), "province": rules.place("province")}
    return addresses.withColumns(place_exprs).select(ADDRESS_FILE.columns)
