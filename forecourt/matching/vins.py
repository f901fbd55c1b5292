"""Fuzzy matching of mistyped VINs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import empty_to_null, normalize_upper
from forecourt.operators.edits import nearest_within_one_edit
from forecourt.sources.scratch import materialize


def repair_orphan_vins(tickets: DataFrame, sales: DataFrame) -> DataFrame:
    """Match each serviced VIN without a sale to sold VINs within one edit, ignoring case and padding.

    A VIN is suggested only if it is the single nearest candidate.
    """
    normalised_vin = empty_to_null(normalize_upper("vin"))
    orphans = materialize(
        tickets.dropna(subset="vin")
        .groupBy("vin")
        .agg(F.count("*").alias("ticket_rows"))
        .join(sales.select("vin").distinct(), "vin", "left_anti")
        .withColumn("text", normalised_vin)
    )
    nearest = nearest_within_one_edit(
        orphans.select("text").dropna().distinct(),
        sales.select(normalised_vin.alias("entry")).dropna().distinct(),
    )
    return orphans.join(nearest, "text", "left").select(
        "vin",
        "ticket_rows",
        "distance",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("entry")).alias("suggested_vin"),
    )
