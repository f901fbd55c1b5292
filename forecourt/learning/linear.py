"""Helpers for using feature columns with MLlib linear models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble non-null numeric columns into the ``features`` vector that MLlib estimators expect."""
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return a fitted model's linear predictor as a column expression, without building a vector per row."""
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum((feature * weight for feature, weight in terms), F.lit(model.intercept))
