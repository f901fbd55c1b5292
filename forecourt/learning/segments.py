"""Segment customers by purchase and service behaviour."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import sum_or_zero
from forecourt.learning.linear import feature_vector
from forecourt.operators.rows import union_by_name
from forecourt.rules import STRICT
from forecourt.sources.scratch import materialize

log = logging.getLogger(__name__)

MEASURES = ("sale_rows", "spend", "ticket_rows")
# Customers are binned into grid cells of this size, in standard deviations, before clustering.
GRID_CELL_SIZE = 0.05
# k-means can converge to a local minimum; restart until the unexplained variance ratio is at most this.
GOOD_FIT = 0.25
MAX_STARTS = 8


def segment_customers(
    customers: DataFrame, sales: DataFrame, tickets: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Return each customer's sale count, spend, ticket count and zero-based k-means ``segment``.

    The three measures are log-transformed and standardised before clustering. Segments are
    numbered from least to most active.
    """
    behaviour = materialize(_aggregate_customer_behaviour(customers, sales, tickets))
    log_measures = [F.log1p(measure) for measure in MEASURES]
    count, means, stddevs = behaviour.agg(
        F.count("*"),
        F.array(*map(F.avg, log_measures)),
        F.array(*map(F.stddev_pop, log_measures)),
    ).first()
    features = [
        (value - mean) / stddev
        for value, mean, stddev in zip(log_measures, means, stddevs, strict=True)
        if stddev
    ]
    if not features:
        return behaviour.withColumn("segment", F.lit(0))

    centroids = _fit_centroids(
        behaviour, features, num_segments, total_variance=count * len(features)
    )
    squared_distances = F.array(
        *[
            sum(
                (feature - value) * (feature - value)
                for feature, value in zip(features, centroid, strict=True)
            )
            for centroid in sorted(centroids, key=sum)
        ]
    )
    nearest_index = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    return behaviour.withColumn("segment", nearest_index.cast("int"))


def _aggregate_customer_behaviour(
    customers: DataFrame, sales: DataFrame, tickets: DataFrame
) -> DataFrame:
    customer_id = F.col("customer_id").alias("id")
    events = union_by_name(
        [
            customers.select("id", F.lit(True).alias("is_listed")),
            sales.select(
                customer_id, F.greatest(STRICT.price(), F.lit(0)).alias("paid")
            ),
            tickets.select(customer_id, F.lit(True).alias("is_ticket")),
        ]
    )
    return (
        events.groupBy("id")
        .agg(
            F.bool_or("is_listed").alias("is_listed"),
            F.count("paid").alias("sale_rows"),
            sum_or_zero("paid").alias("spend"),
            F.count("is_ticket").alias("ticket_rows"),
        )
        .filter("is_listed")
        .drop("is_listed")
    )


def _fit_centroids(
    behaviour: DataFrame,
    features: list[Column],
    num_segments: int,
    total_variance: float,
) -> list[list[float]]:
    """Fit weighted k-means on grid cells, whose count grows much more slowly than the customer count."""
    cells = (
        behaviour.groupBy(*[F.floor(feature / GRID_CELL_SIZE) for feature in features])
        .agg(
            feature_vector([F.avg(feature) for feature in features]),
            F.count("*").alias("customers"),
        )
        .select("features", "customers")
    )
    fits = []
    for seed in range(MAX_STARTS):
        model = KMeans(k=num_segments, weightCol="customers", seed=seed, tol=0.02).fit(
            cells
        )
        fits.append(
            (
                model.summary.trainingCost,
                [centroid.tolist() for centroid in model.clusterCenters()],
            )
        )
        if model.summary.trainingCost <= GOOD_FIT * total_variance:
            break
    else:
        unexplained_ratio = min(fits)[0] / total_variance
        log.warning(
            "%d segments leave %.0f%% of the variance unexplained",
            num_segments,
            100 * unexplained_ratio,
        )
    return min(fits)[1]
