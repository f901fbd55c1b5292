"""Reports on the duplicate rule: the groups it flags and the near-duplicates it misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.conditions import flag
from forecourt.functions.numbers import sum_or_zero
from forecourt.functions.text import normalize_upper
from forecourt.operators.joins import lookup_join
from forecourt.operators.skew import with_accurate_size
from forecourt.rules import DUPLICATE_KEY, STRICT

NEAR_DUPLICATE_DAYS = 3


def classify_duplicate_groups(sales: DataFrame) -> DataFrame:
    """Classify each suspected duplicate group by ``kind`` and sum its excluded revenue.

    SAME_VEHICLE suggests a duplicate entry; DISTINCT_VEHICLES suggests a real multi-vehicle order.
    """
    groups = sales.groupBy(*DUPLICATE_KEY).agg(
        F.count("*").alias("sale_rows"),
        F.count("vin").alias("rows_with_vin"),
        F.count_distinct("vin").alias("distinct_vins"),
        sum_or_zero(STRICT.price()).alias("withheld_total"),
        F.min("created_at").alias("first_entered"),
        F.max("created_at").alias("last_entered"),
    )
    row_count = F.col("sale_rows")
    distinct_vins = F.col("distinct_vins")
    kind = (
        F.when(
            (distinct_vins == 1) & (F.col("rows_with_vin") == row_count), "SAME_VEHICLE"
        )
        .when(distinct_vins == row_count, "DISTINCT_VEHICLES")
        .otherwise("MIXED")
    )
    return groups.filter(row_count > 1).select(
        *DUPLICATE_KEY,
        row_count,
        distinct_vins,
        kind.alias("kind"),
        "withheld_total",
        "first_entered",
        "last_entered",
    )


def find_near_duplicates(
    sales: DataFrame, window_days: int = NEAR_DUPLICATE_DAYS
) -> DataFrame:
    """Find sales with the same customer and model that are within ``window_days`` of each other.

    Models are compared ignoring case and surrounding whitespace. ``is_new_suspect`` flags the sales
    that the exact rule misses. The window functions run over daily counts, so partition size depends
    on the date range rather than on a customer's sales volume.
    """
    valid_df = sales.select("vin", *DUPLICATE_KEY).dropna(subset=DUPLICATE_KEY)
    daily_counts = valid_df.groupBy(*DUPLICATE_KEY).agg(F.count("*").alias("copies"))
    daily_counts = daily_counts.withColumns(
        {"family": normalize_upper("model"), "day": F.unix_date("invoice_date")}
    )

    day, sale_count = F.col("day"), F.col("copies")
    window_spec = Window.partitionBy("customer_id", "family").orderBy(day)
    min_gap_days = F.least(
        day - F.max(day).over(window_spec.rangeBetween(-window_days, -1)),
        F.min(day).over(window_spec.rangeBetween(1, window_days)) - day,
    )
    has_same_day_match = F.sum(sale_count).over(window_spec.rangeBetween(0, 0)) > 1
    near_duplicates = daily_counts.select(
        *DUPLICATE_KEY,
        (
            F.sum(sale_count).over(window_spec.rangeBetween(-window_days, window_days))
            - 1
        ).alias("neighbours"),
        F.when(has_same_day_match, 0).otherwise(min_gap_days).alias("nearest_days"),
        flag(sale_count == 1).alias("is_new_suspect"),
    ).filter(F.col("neighbours") > 0)
    return lookup_join(
        valid_df, with_accurate_size(near_duplicates), DUPLICATE_KEY, "inner"
    )
