"""Distinct counts, quantiles and frequent values from mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import month_label, month_start, year_label
from forecourt.operators.rows import union_by_name
from forecourt.operators.skew import find_frequent_values
from forecourt.plans.sales import get_complete_sales

# 2^14 HyperLogLog registers: at most 16 kB per sketch, for a standard error below 1%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# Allowing for sketch error, this threshold finds every key with at least 0.2% of rows and none below 0.1%.
HOT_KEY_SHARE = 0.0015

_DISTINCT_COUNT_COLUMNS = {"vehicles": "vin", "customers": "customer_id"}


def build_monthly_service_sketches(tickets: DataFrame) -> DataFrame:
    """Return the ticket count and HLL sketches of vehicles and customers for each service ``month``."""
    return (
        tickets.dropna(subset="service_date")
        .groupBy(month_start("service_date").alias("month"))
        .agg(
            F.count("*").alias("ticket_rows"),
            *[
                _distinct_sketch(column).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ],
        )
    )


def _distinct_sketch(column: str) -> Column:
    # Hash first: the sketch ignores empty strings, which must count as a distinct value here.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_PRECISION
    )


def estimate_service_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into ticket, vehicle and customer counts by month, year and overall (``all``)."""
    periods = F.array(month_label("month"), year_label(F.year("month")), F.lit("all"))
    return (
        sketches.withColumn("periode", F.explode(periods))
        .groupBy("periode")
        .agg(
            F.sum("ticket_rows").alias("ticket_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ],
        )
    )


def estimate_price_quantiles(sales: DataFrame) -> DataFrame:
    """Return units and approximate price quantiles per year and model, excluding suspected duplicates."""
    price_quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_complete_sales(sales)
        .groupBy(F.year("invoice_date").alias("sale_year"), "model")
        .agg(
            F.count("*").alias("units"),
            *[
                price_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find values that account for roughly ``min_share`` or more of each column's non-null rows."""
    return union_by_name(
        find_frequent_values(df.dropna(subset=column), F.col(column), min_share).select(
            F.lit(column).alias("column_name"),
            F.col("value").cast("string").alias("key_value"),
            "estimated_rows",
        )
        for column in columns
    )
