"""Key and referential integrity checks for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import sum_or_zero
from forecourt.operators.constraints import find_invalid_keys
from forecourt.operators.rows import union_by_name

# The expected unique key of each table. Only the customer id is enforced.
RAW_KEYS = {
    "customers_raw": "id",
    "sales_raw": "vin",
    "after_sales_raw": "service_ticket",
    "customer_addresses_raw": "id",
}


def find_key_violations(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str] = RAW_KEYS
) -> DataFrame:
    """Find null and duplicate keys per table; ``distinct_rows`` of 1 means the rows are identical."""
    return union_by_name(
        find_invalid_keys(df, keys[name]).select(
            F.lit(name).alias("table_name"),
            F.col(keys[name]).cast("string").alias("key_value"),
            "row_count",
            "distinct_rows",
        )
        for name, df in tables.items()
    )


def check_referential_integrity(
    customers: DataFrame, sales: DataFrame, tickets: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Count unmatched rows, rows with multiple matches and join output rows per table relationship."""
    customer_stats = _compute_join_stats(
        {
            "customer": customers.select("id"),
            "sale": sales.select("customer_id"),
            "ticket": tickets.select("customer_id"),
            "address": addresses.select("customer_id"),
        },
        [
            ("sale", "customer"),
            ("ticket", "customer"),
            ("address", "customer"),
            ("ticket", "address"),
        ],
    )
    vehicle_stats = _compute_join_stats(
        {"ticket": tickets.select("vin"), "sale": sales.select("vin")},
        [("ticket", "sale")],
    )
    return customer_stats.union(vehicle_stats)


def _compute_join_stats(
    key_dfs: Mapping[str, DataFrame], relationships: list[tuple[str, str]]
) -> DataFrame:
    """Compute child-to-parent join statistics for one join key from per-key row counts, without joining."""
    tagged_keys = union_by_name(
        df.toDF("key").withColumn(name, F.lit(True)) for name, df in key_dfs.items()
    )
    key_counts = tagged_keys.groupBy("key").agg(
        *[F.count(name).alias(name) for name in key_dfs]
    )

    stats = []
    for child, parent in relationships:
        child_count = F.col(child)
        match_count = F.when(F.isnotnull("key"), F.col(parent))
        stats.append(
            F.struct(
                F.lit(f"{child}_{parent}").alias("link"),
                sum_or_zero(child_count).alias("child_rows"),
                sum_or_zero(F.when(F.isnull("key"), child_count)).alias("null_keys"),
                sum_or_zero(F.when(match_count == 0, child_count)).alias(
                    "unmatched_rows"
                ),
                F.count_if((match_count == 0) & (child_count > 0)).alias(
                    "unmatched_keys"
                ),
                sum_or_zero(F.when(match_count > 1, child_count)).alias(
                    "multi_matched_rows"
                ),
                sum_or_zero(child_count * F.greatest(match_count, F.lit(1))).alias(
                    "expanded_rows"
                ),
            )
        )
    return key_counts.agg(F.array(*stats).alias("links")).select(F.inline("links"))
