"""Derive current addresses, latest versions and address history from the landed address rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import flag
from forecourt.functions.text import (
    empty_to_null,
    normalize_place_name,
    trim_whitespace,
)
from forecourt.operators.history import build_validity_periods
from forecourt.operators.rows import max_row_per_key, union_by_name
from forecourt.schemas import ADDRESS_FILE

ADDRESS_PARTS = ("address", "city", "province")

# Sort order for the versions of an address id; the highest is the latest.
_VERSION_ORDER = ("created_at", "source_file", "customer_id", *ADDRESS_PARTS)


def normalise_address_parts() -> dict[str, Column]:
    """Return expressions that trim all address parts and title-case the city and province."""
    return {
        "address": trim_whitespace("address"),
        "city": normalize_place_name("city"),
        "province": normalize_place_name("province"),
    }


def place_or_unknown(column: str) -> Column:
    """Normalise a city or province for reporting, defaulting to ``Unknown`` if null or blank."""
    return F.coalesce(empty_to_null(normalize_place_name(column)), F.lit("Unknown"))


def format_address() -> Column:
    """Join the non-null address parts with commas; empty string if all are null."""
    return F.concat_ws(", ", *ADDRESS_PARTS)


def get_latest_addresses(
    addresses: DataFrame, *extra_aggs: Column, parts: tuple[str, ...] = ADDRESS_PARTS
) -> DataFrame:
    """Return each customer's latest address row as stored, breaking ties by highest id, then ``parts``."""
    order_by = ["created_at", "id", *parts]
    return max_row_per_key(
        addresses.dropna(subset="customer_id"), ["customer_id"], order_by, *extra_aggs
    )


def build_current_addresses(addresses: DataFrame) -> DataFrame:
    """Return each customer's latest address, normalised, with their address row count."""
    latest_df = get_latest_addresses(
        addresses, F.count("*").alias("rows_seen")
    ).withColumns(normalise_address_parts())
    return latest_df.select(
        "customer_id", "id", *ADDRESS_PARTS, "created_at", "rows_seen"
    )


def build_address_history(addresses: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 address history: numbered versions with contiguous validity periods.

    A consecutive repeat of an address creates no new version; returning to an earlier address does.
    """
    valid_df = addresses.dropna(subset=["customer_id", "created_at"])
    deduplicated_df = max_row_per_key(
        valid_df.withColumns(normalise_address_parts()),
        ["customer_id", "created_at"],
        ["id", *ADDRESS_PARTS],
    )
    observations = deduplicated_df.select(
        "customer_id",
        F.col("created_at").alias("valid_from"),
        F.struct(*ADDRESS_PARTS).alias("state"),
    )
    return build_validity_periods(
        observations, "customer_id", skew_from=valid_df
    ).select(
        "customer_id",
        "version_no",
        "state.*",
        "valid_from",
        "valid_to",
        flag(F.isnull("valid_to")).alias("is_current"),
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version for each non-null address id."""
    latest_df = max_row_per_key(versions.dropna(subset="id"), ["id"], _VERSION_ORDER)
    return latest_df.select(*ADDRESS_FILE.columns, "source_file")


def upsert_versions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert ``incoming_df`` into ``existing_df``, keeping the latest version per id.

    Adds an ``outcome`` of inserted, updated or unchanged. Identical values from another file are unchanged.
    """
    versions = union_by_name(
        [
            existing_df.withColumn("is_stored", F.lit(True)),
            incoming_df.dropna(subset="id"),
        ]
    )
    row_values = F.struct(*ADDRESS_FILE.columns)
    previous_values = F.max(F.when(F.col("is_stored"), row_values)).alias("before")
    outcome = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") != row_values, "updated")
        .otherwise("unchanged")
    )
    merged_df = max_row_per_key(versions, ["id"], _VERSION_ORDER, previous_values)
    return merged_df.select(
        *ADDRESS_FILE.columns, "source_file", outcome.alias("outcome")
    )
