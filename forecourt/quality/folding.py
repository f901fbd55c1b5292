"""Compare exact string matching with the source database's case- and accent-insensitive collation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.conditions import flag
from forecourt.functions.text import folded
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import union_by_name
from forecourt.operators.skew import with_accurate_size
from forecourt.rules import DUPLICATE_KEY


def flag_folded_duplicates(sales: DataFrame) -> DataFrame:
    """Return every sale with duplicate flags for exact and for case- and accent-insensitive model matching."""
    folded_df = sales.select(
        "vin", *DUPLICATE_KEY, folded("model").alias("folded_model")
    )
    folded_key = [
        "folded_model" if column == "model" else column for column in DUPLICATE_KEY
    ]
    # This window is safe from skew: each partition has one row per model spelling, not one per sale.
    folded_count = F.sum("count").over(Window.partitionBy(*folded_key))
    duplicate_groups = (
        folded_df.groupBy(*DUPLICATE_KEY, "folded_model")
        .count()
        .select(
            *DUPLICATE_KEY,
            flag(F.col("count") > 1).alias("is_duplicate_exact"),
            flag(folded_count > 1).alias("is_duplicate_folded"),
        )
        .filter(F.col("is_duplicate_folded") == 1)
    )
    flagged_df = lookup_join(
        folded_df.drop("folded_model"),
        with_accurate_size(duplicate_groups),
        DUPLICATE_KEY,
        nulls_match=True,
    )
    return flagged_df.fillna(0, ["is_duplicate_exact", "is_duplicate_folded"])


def flag_folded_orphans(tickets: DataFrame, sales: DataFrame) -> DataFrame:
    """Count exact and folded sale matches per serviced VIN, flagging VINs with neither as orphans."""
    combined_df = union_by_name(
        [
            tickets.select("vin", F.lit(1).alias("ticket")),
            sales.select("vin", F.lit(1).alias("sale")),
        ]
    )
    vin_counts = (
        combined_df.dropna(subset="vin")
        .groupBy("vin")
        .agg(
            F.count("ticket").alias("ticket_rows"), F.count("sale").alias("exact_sales")
        )
    )
    return (
        vin_counts.withColumn(
            "folded_sales", F.sum("exact_sales").over(Window.partitionBy(folded("vin")))
        )
        .filter(F.col("ticket_rows") > 0)
        .withColumn("is_orphan_vin", flag(F.col("folded_sales") == 0))
    )
