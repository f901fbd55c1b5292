"""Revenue filtering, sales deduplication and the sales mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import month_label, month_start
from forecourt.operators.duplicates import keep_unique_key_rows
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import max_row_per_key, diff_rows, sum_by
from forecourt.operators.skew import with_accurate_size
from forecourt.rules import DUPLICATE_KEY, STRICT, CleaningRules, price_class

# Business key: rows that match on these columns represent the same sale.
SALE_KEY = ("vin", *DUPLICATE_KEY)


def get_revenue_sales(sales: DataFrame) -> DataFrame:
    """Return the raw sales that count as revenue, with parsed prices.

    All rows in a suspected duplicate group are excluded, even if their VINs differ.
    """
    parsed_df = sales.select(*DUPLICATE_KEY, STRICT.price().alias("price"))
    return keep_unique_key_rows(parsed_df, DUPLICATE_KEY)


def get_complete_sales(sales: DataFrame) -> DataFrame:
    """Return the revenue sales with a non-null price, model and invoice date."""
    return get_revenue_sales(sales.dropna(subset=["model", "invoice_date"])).dropna(
        subset="price"
    )


def build_sales_summary(
    revenue_sales: DataFrame, rules: CleaningRules = STRICT
) -> DataFrame:
    """Build the sales mart: revenue by month, price class and model. Constraints are not checked here."""
    group_keys = [
        month_start("invoice_date").alias("periode"),
        price_class().alias("class"),
    ]
    totals = sum_by(
        revenue_sales,
        group_keys,
        ["model"],
        F.sum("price").alias("total"),
        rules.folds_text,
    )
    return totals.withColumn("periode", month_label("periode"))


def count_sales_per_vehicle(sales: DataFrame) -> DataFrame:
    """Count the sales per ``vin`` as ``sale_rows``, including suspected duplicates."""
    return sales.groupBy("vin").agg(F.count("*").alias("sale_rows"))


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Keep the latest record per sale, breaking ties by highest price.

    Different vehicles bought together remain separate sales. Adds ``entries``, the record count for
    the sale, and ``price_text``, the raw price of the retained record.
    """
    parsed_df = sales.withColumns(
        {"price_text": F.col("price"), "price": STRICT.price()}
    )
    order_by = ["created_at", "price", "price_text"]
    deduplicated_df = max_row_per_key(
        parsed_df, SALE_KEY, order_by, F.count("*").alias("entries")
    )
    return deduplicated_df.select(
        *SALE_KEY, "price", "created_at", "entries", "price_text"
    )


def get_dropped_duplicates(sales: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Return the distinct raw records dropped by deduplication, with their counts as ``copies``."""
    retained_df = with_accurate_size(
        deduplicated_df.filter(F.col("entries") > 1).withColumn(
            "price", F.col("price_text")
        )
    )
    duplicate_sales = lookup_join(
        sales, retained_df.select(*SALE_KEY), SALE_KEY, "left_semi", nulls_match=True
    )
    dropped_df = diff_rows(retained_df.select(sales.columns), duplicate_sales)
    return dropped_df.select(*sales.columns, F.col("delta").alias("copies"))
