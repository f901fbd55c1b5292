"""Revenue reports by period, region and buyer segment. Like the mart, they exclude suspected duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import age_in_years, month_label, month_start
from forecourt.functions.numbers import sum_or_zero
from forecourt.operators.joins import as_of_join, lookup_join
from forecourt.operators.skew import with_accurate_size
from forecourt.plans.addresses import place_or_unknown
from forecourt.plans.cleaning import clean_customers
from forecourt.plans.sales import get_complete_sales, get_revenue_sales
from forecourt.rules import price_class

AGE_GROUP_YEARS = 10


def _sale_year() -> Column:
    return F.year("invoice_date").alias("sale_year")


def _sales_aggregates() -> list[Column]:
    return [F.count("*").alias("units"), sum_or_zero("price").alias("total")]


def _rollup_aggregates() -> list[Column]:
    return [F.sum("units").alias("units"), F.sum("total").alias("total")]


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Aggregate units and revenue by year, price class and model; a null dimension marks a subtotal."""
    grouped_sales = get_complete_sales(sales).groupBy(
        _sale_year(), price_class().alias("class"), "model"
    )
    # Pre-aggregate, because the cube expands each input row into eight grouping sets.
    return (
        grouped_sales.agg(*_sales_aggregates())
        .cube("sale_year", "class", "model")
        .agg(*_rollup_aggregates())
    )


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Return each model's monthly revenue since its first sale, compared with the prior month and year."""
    monthly_revenue = with_accurate_size(
        get_complete_sales(sales)
        .groupBy("model", month_start("invoice_date").alias("sold_in"))
        .agg(F.sum("price").alias("revenue"))
    )
    next_sale_month = F.lead("sold_in").over(
        Window.partitionBy("model").orderBy("sold_in")
    )
    max_month = monthly_revenue.agg(F.max("sold_in")).scalar()
    month, total = F.col("month"), F.col("total")
    gap_filled = (
        monthly_revenue.withColumn(
            "quiet_until", F.coalesce(F.add_months(next_sale_month, -1), max_month)
        )
        .withColumn(
            "month",
            F.explode(F.sequence("sold_in", "quiet_until", F.expr("INTERVAL 1 MONTH"))),
        )
        .withColumn(
            "total", F.when(month == F.col("sold_in"), F.col("revenue")).otherwise(0)
        )
    )

    model_window = Window.partitionBy("model").orderBy(month)
    ytd_window = Window.partitionBy("model", F.year(month)).orderBy(month)
    last_year_total = F.lag(total, 12).over(model_window)
    return gap_filled.select(
        "model",
        month_label(month).alias("periode"),
        total,
        F.lag(total).over(model_window).alias("previous_total"),
        last_year_total.alias("last_year_total"),
        F.sum(total).over(ytd_window).alias("year_to_date"),
        F.try_divide(total - last_year_total, last_year_total).alias("growth"),
    )


def revenue_by_region(sales: DataFrame, addresses: DataFrame) -> DataFrame:
    """Aggregate yearly units and revenue by the buyer's province and city as of the invoice date."""
    address_versions = addresses.select(
        "customer_id",
        F.col("created_at").cast("date").alias("valid_from"),
        F.struct("created_at", "id", "city", "province").alias("version"),
    )
    dated_sales = get_revenue_sales(sales.dropna(subset="invoice_date")).drop("model")
    totals_by_raw_region = (
        as_of_join(
            dated_sales,
            address_versions,
            "customer_id",
            "invoice_date",
            skew_from=sales,
        )
        .groupBy(_sale_year(), "version.province", "version.city")
        .agg(*_sales_aggregates())
    )
    region_columns = [
        place_or_unknown(column).alias(column) for column in ("province", "city")
    ]
    return totals_by_raw_region.groupBy("sale_year", *region_columns).agg(
        *_rollup_aggregates()
    )


def revenue_by_age(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate units and revenue by customer type, age group and price class; -1 means unknown age."""
    buyers = clean_customers(customers).select(
        F.col("id").alias("customer_id"), "dob", "customer_type"
    )
    age = age_in_years("dob", "invoice_date")
    has_age = (F.col("customer_type") == "INDIVIDUAL") & (
        F.col("dob") <= F.col("invoice_date")
    )
    return (
        lookup_join(get_revenue_sales(sales), buyers, ["customer_id"], skew_from=sales)
        .groupBy(
            F.coalesce("customer_type", F.lit("UNKNOWN")).alias("customer_type"),
            F.when(has_age, age - age % AGE_GROUP_YEARS)
            .otherwise(-1)
            .alias("age_from"),
            price_class().alias("class"),
        )
        .agg(*_sales_aggregates())
    )
