"""Impute sale prices from the vehicle model and invoice date."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import folded, trim_whitespace
from forecourt.operators.joins import lookup_join
from forecourt.operators.ordering import lower_median
from forecourt.operators.skew import with_accurate_size
from forecourt.rules import STRICT
from forecourt.sources.scratch import materialize

# A price that differs from its model's median by this factor gets weight 0.5; typos get near-zero weight.
HALF_WEIGHT_FACTOR = 1.6
# Cap the trend adjustment at this factor so that predictions stay finite for mistyped dates.
MAX_DRIFT = 10.0


def impute_prices(sales: DataFrame) -> DataFrame:
    """Return a ``predicted_price`` for each sale that has a model and an invoice date.

    Regresses log price on a per-model intercept and a shared time trend. Spelling variants of a model
    are grouped into a family, and unseen models fall back to the global intercept. ``split`` is impute
    for sales without a valid price, test for the latest year, and train otherwise.
    """
    valid_sales = sales.dropna(subset=["model", "invoice_date"])
    year = F.year("invoice_date")
    test_year = valid_sales.agg(F.max(year)).first()[0]
    test_or_train = F.when(year == test_year, "test").otherwise("train")
    prices = valid_sales.select(
        "vin", "model", "invoice_date", STRICT.price().alias("price")
    )
    prices = prices.withColumn(
        "split", F.when(F.col("price") > 0, test_or_train).otherwise("impute")
    )
    features_df = prices.withColumns(
        {"family": folded(trim_whitespace("model")), "day": F.unix_date("invoice_date")}
    )

    family_stats = materialize(
        _fit_families(features_df.filter(F.col("split") == "train"))
    )
    prediction = _predicted_price(family_stats).alias("predicted_price")
    return lookup_join(features_df, family_stats, ["family"]).select(
        *prices.columns, prediction
    )


def _fit_families(train_df: DataFrame) -> DataFrame:
    """Compute the sufficient statistics for weighted least squares for each model family."""
    medians = with_accurate_size(lower_median(train_df, ["family"], "price", "median"))
    day = F.col("day").cast("double")
    log_ratio = F.log(F.col("price") / F.col("median"))
    weight = 1 / (1 + F.pow(log_ratio / math.log(HALF_WEIGHT_FACTOR), 6))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def comoment_with_day(value: Column) -> Column:
        comoment = F.sum(weight) * (
            weighted_mean(value * day) - weighted_mean(value) * weighted_mean(day)
        )
        return F.when(F.min(day) < F.max(day), comoment).otherwise(0.0)

    return (
        lookup_join(train_df, medians, ["family"], "inner")
        .groupBy("family")
        .agg(
            F.sum(weight).alias("sales"),
            (F.log(F.max("median")) + weighted_mean(log_ratio)).alias("level"),
            weighted_mean(day).alias("mean_day"),
            comoment_with_day(log_ratio).alias("covariation"),
            comoment_with_day(day).alias("variation"),
        )
    )


def _predicted_price(family_stats: DataFrame) -> Column:
    """Build the prediction for sales joined to their family statistics; null without training data."""

    def with_global_fallback(column: str) -> Column:
        return F.coalesce(column, F.lit(global_stats[column]))

    weight = F.col("sales")
    global_stats = family_stats.agg(
        F.try_divide(F.sum("covariation"), F.sum("variation")).alias("slope"),
        *[
            (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name)
            for name in ("level", "mean_day")
        ],
    ).first()
    drift = F.exp(
        (F.col("day") - with_global_fallback("mean_day")) * (global_stats.slope or 0.0)
    )
    bounded_drift = F.least(F.greatest(drift, F.lit(1 / MAX_DRIFT)), F.lit(MAX_DRIFT))
    return F.round(F.exp(with_global_fallback("level")) * bounded_drift, 1)
