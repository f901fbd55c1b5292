"""Delays between events and their entry, which determine how far back late-arriving data changes the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import bucketize
from forecourt.operators.rows import union_by_name

# Inclusive lower bound of each delay bucket, in days.
DELAY_BUCKETS = {
    "same_day": 0,
    "within_week": 1,
    "within_month": 8,
    "within_year": 32,
    "later": 367,
}


def summarise_entry_delays(sales: DataFrame, tickets: DataFrame) -> DataFrame:
    """Bucket rows by delay since invoice or service, returning counts and shares per table and entry year."""
    events = union_by_name(
        [
            sales.withColumns(
                {"table_name": F.lit("sales_raw"), "day": F.col("invoice_date")}
            ),
            tickets.withColumns(
                {"table_name": F.lit("after_sales_raw"), "day": F.col("service_date")}
            ),
        ]
    )
    delay_days = F.datediff("created_at", "day")
    delay_bucket = bucketize(delay_days, DELAY_BUCKETS, below="in_advance")
    counts = (
        events.dropna(subset=["day", "created_at"])
        .groupBy(
            "table_name",
            F.year("created_at").alias("entry_year"),
            delay_bucket.alias("delay"),
        )
        .agg(F.count("*").alias("row_count"), F.max(delay_days).alias("longest_days"))
    )
    total_rows = F.sum("row_count").over(Window.partitionBy("table_name", "entry_year"))
    return counts.withColumn("share", F.col("row_count") / total_rows)
