"""Forecast monthly unit sales per vehicle model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import month_label, month_start
from forecourt.functions.numbers import sum_or_zero
from forecourt.plans.sales import get_revenue_sales
from forecourt.sources.scratch import materialize

FORECAST_MONTHS = 12
# Annual decay factor for the recency weights used in the trend fit and in each model's market share.
YEARLY_DECAY = 0.7
# Tukey's biweight cutoff: a month's weight tapers to zero at this many standard deviations from the fit.
OUTLIER_DEVIATIONS = 4.685
_REFIT_ITERATIONS = 30


def forecast_units(sales: DataFrame) -> DataFrame:
    """Return forecast, actual and prior-year units per model for the latest twelve months.

    Monthly sales per model are noisy, so trend and seasonality are fitted on total sales and the forecast
    is allocated by recent market share. Training uses only the months before the test period.
    """
    monthly = materialize(
        get_revenue_sales(sales.dropna(subset=["model", "invoice_date"]))
        .groupBy("model", month_start("invoice_date").alias("month"))
        .agg(F.count("*").alias("units"))
    )
    last_month = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    first_test_month = F.add_months(last_month, 1 - FORECAST_MONTHS)
    # Test months have steps 0 to 11; training months have negative steps.
    step, units = F.col("step"), F.col("units")
    monthly = monthly.withColumn(
        "step", F.months_between("month", first_test_month).cast("int")
    )

    age = -step
    weight = F.when(step < 0, units * F.pow(F.lit(YEARLY_DECAY), age / FORECAST_MONTHS))
    # Only one row per month is collected to the driver.
    history = monthly.filter(step < 0).groupBy(age.alias("age"))
    history = sorted(
        history.agg(
            F.sum(units).alias("units"), F.sum(weight).alias("weight")
        ).collect()
    )
    total_forecast = F.lit(
        _forecast_total_units({row.age: row.units for row in history})
    )
    market_share = F.col("weight") / (sum(row.weight for row in history) or 1)

    return (
        monthly.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(FORECAST_MONTHS - 1)))
        )
        .groupBy("model", "ahead")
        .agg(
            sum_or_zero(F.when(step == F.col("ahead"), units)).alias("actual_units"),
            sum_or_zero(F.when(step == F.col("ahead") - FORECAST_MONTHS, units)).alias(
                "last_year_units"
            ),
            F.sum(weight).alias("weight"),
        )
        .dropna(subset="weight")
        .select(
            "model",
            month_label(F.add_months(first_test_month, "ahead")).alias("periode"),
            "actual_units",
            "last_year_units",
            F.round(total_forecast[F.col("ahead")] * market_share, 6).alias(
                "forecast_units"
            ),
        )
    )


def _forecast_total_units(units_by_age: dict[int, int]) -> list[float]:
    """Forecast total units for the next twelve months from historical totals keyed by age in months.

    Fits a linear trend with multiplicative monthly seasonality to the full history. The fit is initialised
    from volume-weighted medians and iteratively reweighted by its residuals, which makes it robust to
    mistyped dates and to empty months before the records begin.
    """
    steps = np.arange(-max(units_by_age, default=1), 0)
    units = np.array([units_by_age.get(-step, 0) for step in steps], dtype=float)
    month = steps % FORECAST_MONTHS
    recency = YEARLY_DECAY ** (-steps / FORECAST_MONTHS)
    level = _weighted_quantile(units, units, 0.5)
    if not level:
        return [0.0] * FORECAST_MONTHS

    trend_coeffs = np.array([0.0, level])
    seasonality = np.array(
        [
            _weighted_quantile(units[month == m], units[month == m], 0.5) / level
            for m in range(FORECAST_MONTHS)
        ]
    )
    for _ in range(_REFIT_ITERATIONS):
        trend = np.polyval(trend_coeffs, steps).clip(0)
        # Variance-stabilising transform: Poisson noise has a standard deviation of about 1 on this scale.
        residuals = 2 * np.abs(np.sqrt(units) - np.sqrt(trend * seasonality[month]))
        cutoff = OUTLIER_DEVIATIONS * max(_weighted_quantile(residuals, units, 0.68), 1)
        weights = (
            recency * (trend > 0) * (1 - (residuals / cutoff).clip(max=1) ** 2) ** 2
        )
        observed, expected = (
            np.bincount(month, weights * values, FORECAST_MONTHS)
            for values in (units, trend)
        )
        seasonality = (observed + 1) / (expected + 1)
        if np.count_nonzero(weights * units) > FORECAST_MONTHS:
            trend_coeffs = np.polyfit(
                steps,
                units / seasonality[month],
                1,
                w=np.sqrt(weights) * seasonality[month],
            )
    return (
        np.polyval(trend_coeffs, np.arange(FORECAST_MONTHS)).clip(0) * seasonality
    ).tolist()


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    """Return the weighted quantile of ``values``, or 0 for empty input."""
    order = values.argsort()
    reaches_quantile = weights[order].cumsum() >= quantile * weights.sum()
    return float(values[order][reaches_quantile.argmax()]) if len(values) else 0.0
