"""Forecast the number of service visits per vehicle."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import flag
from forecourt.learning.linear import feature_vector, linear_score
from forecourt.operators.joins import lookup_join
from forecourt.rules import LENIENT, service_priority
from forecourt.sources.scratch import materialize

# Added to vehicle age in the annual visit rate's denominator so that one early visit does not inflate it.
RATE_DAMPING_YEARS = 0.5


def forecast_visits(
    tickets: DataFrame, sales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return predicted and actual visits in the latest year for vehicles sold and serviced before it.

    Fits a ridge regression on the previous year's visit counts, using features as of the start of
    that year, then applies it to the snapshot for the latest year.
    """
    visits = tickets.select("service_ticket", "vin", "service_date").dropna()
    target_year = visits.agg(F.max(F.year("service_date"))).first()[0] or 0
    snapshots = materialize(
        _build_yearly_snapshots(
            visits.distinct(), sales, customers, [target_year - 1, target_year]
        )
    )

    train_df = snapshots.filter(F.col("year") < target_year)
    prediction = F.col("previous_count").cast("double")
    if not train_df.isEmpty():
        features = _features()
        regression = LinearRegression(
            labelCol="actual_count", solver="normal", regParam=0.01
        )
        model = regression.fit(
            train_df.select(feature_vector(features), "actual_count")
        )
        prediction = F.round(F.greatest(linear_score(model, features), F.lit(0.0)), 6)
    return (
        snapshots.filter(F.col("year") == target_year)
        .select(
            "vin", "previous_count", "actual_count", prediction.alias("predicted_count")
        )
        .withColumn("predicted_priority", service_priority("predicted_count"))
    )


def _build_yearly_snapshots(
    visits: DataFrame, sales: DataFrame, customers: DataFrame, years: list[int]
) -> DataFrame:
    """Return one row per vehicle and ``year`` with start-of-year features and that year's visit count."""
    visit_year = F.year("service_date")
    sale_year = F.year("invoice_date")

    def aggregate_visits(year: int) -> Column:
        return F.struct(
            F.lit(year).alias("year"),
            F.count_if(visit_year == year).alias("actual_count"),
            F.count_if(visit_year == year - 1).alias("previous_count"),
            F.count_if(visit_year < year).alias("earlier_count"),
            F.max(F.when(visit_year < year, F.col("service_date"))).alias("last_visit"),
        )

    def aggregate_sales(year: int) -> Column:
        return F.struct(
            F.min(F.when(sale_year < year, F.col("invoice_date"))).alias("first_sold"),
            F.max(flag((sale_year < year) & (F.col("buyer") == "COMPANY"))).alias(
                "is_company_car"
            ),
        )

    buyers = customers.select(
        F.col("id").alias("customer_id"), LENIENT.customer_type().alias("buyer")
    )
    purchases = lookup_join(
        sales.select("vin", "customer_id", "invoice_date"), buyers, ["customer_id"]
    )
    visit_stats = visits.groupBy("vin").agg(
        F.array(*map(aggregate_visits, years)).alias("servicing")
    )
    sales_stats = purchases.groupBy("vin").agg(
        F.array(*map(aggregate_sales, years)).alias("selling")
    )
    return (
        visit_stats.join(sales_stats, "vin")
        .select("vin", F.inline(F.arrays_zip("servicing", "selling")))
        .select("vin", "servicing.*", "selling.*")
        .dropna(subset=["last_visit", "first_sold"])
    )


def _features() -> list[Column]:
    def years_since(date_col: str) -> Column:
        return F.datediff(F.make_date("year", F.lit(1), F.lit(1)), date_col) / 365.25

    age = years_since("first_sold")
    visit_rate = F.col("earlier_count") / (age + RATE_DAMPING_YEARS)
    # Both decay exponentially from 1 towards 0, with vehicle age and time since the last visit respectively.
    age_decay = F.exp(-age)
    recency = F.exp(-years_since("last_visit"))
    is_company_car = F.col("is_company_car")
    return [
        F.col("previous_count"),
        visit_rate,
        age_decay,
        recency,
        is_company_car,
        visit_rate * age_decay,
        visit_rate * recency,
        is_company_car * age_decay,
    ]
