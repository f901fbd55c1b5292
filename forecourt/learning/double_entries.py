"""Classify candidate duplicate sales as double entries, using manual reviews as labels."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import flag
from forecourt.functions.text import normalize_upper
from forecourt.learning.linear import feature_vector, linear_score
from forecourt.operators.duplicates import find_duplicate_keys
from forecourt.operators.joins import lookup_join
from forecourt.rules import DUPLICATE_KEY, LENIENT
from forecourt.sources.scratch import materialize

log = logging.getLogger(__name__)

# Training normally converges within a tenth of this limit.
MAX_ITERATIONS = 200
# A typo leaves either the VIN's prefix or suffix intact, while distinct vehicles rarely share one this long.
VIN_SUFFIX_LENGTH = 4


def score_duplicate_groups(
    sales: DataFrame, customers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each candidate duplicate group with its double-entry probability as ``score``.

    Fits a logistic regression on the latest review label for each group. The last reviewed invoice
    year is held out as the test ``split``. If the training set does not contain both classes,
    every score is 0.5.
    """
    latest_labels = (
        reviews.dropna(subset="is_double_entry")
        .groupBy(*DUPLICATE_KEY)
        .agg(F.max_by("is_double_entry", "review_id").alias("label"))
    )
    groups = materialize(
        _compute_group_stats(sales, customers).join(
            latest_labels, list(DUPLICATE_KEY), "left"
        )
    )

    year = F.year("invoice_date")
    year_labels = (
        groups.dropna(subset="label").select(year, "label").distinct().collect()
    )
    test_year = max((labelled_year for labelled_year, _ in year_labels), default=None)
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(year == test_year, "test")
        .otherwise("train")
    )

    score = F.lit(0.5)
    if {0, 1} <= {
        label for labelled_year, label in year_labels if labelled_year != test_year
    }:
        features = _features()
        train_df = groups.filter((split == "train") & F.col("label").isin(0, 1))
        model = LogisticRegression(regParam=0.02, maxIter=MAX_ITERATIONS, tol=1e-3).fit(
            train_df.select(feature_vector(features), "label")
        )
        if model.summary.totalIterations >= MAX_ITERATIONS:
            log.warning(
                "the classifier has not converged after %d iterations", MAX_ITERATIONS
            )
        score = 1 / (1 + F.exp(-linear_score(model, features)))
    return groups.select(
        *DUPLICATE_KEY, "sale_rows", "label", split.alias("split"), score.alias("score")
    )


def _compute_group_stats(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate similarity statistics for each duplicate group, avoiding pairwise comparisons."""
    keyed_sales = sales.dropna(subset=DUPLICATE_KEY)
    candidates = lookup_join(
        keyed_sales,
        find_duplicate_keys(keyed_sales, DUPLICATE_KEY),
        DUPLICATE_KEY,
        "left_semi",
    )
    vin = normalize_upper("vin")
    price = LENIENT.price()
    affix_len = F.lit(VIN_SUFFIX_LENGTH)
    groups = candidates.groupBy(*DUPLICATE_KEY).agg(
        F.count("*").alias("sale_rows"),
        F.count("vin").alias("rows_with_vin"),
        F.least(
            F.count_distinct(F.left(vin, affix_len)),
            F.count_distinct(F.right(vin, affix_len)),
        ).alias("vehicles"),
        F.levenshtein(F.min(vin), F.max(vin)).alias("vin_edits"),
        (F.min(price) != F.max(price)).alias("prices_differ"),
        F.timestamp_diff("MINUTE", F.min("created_at"), F.max("created_at")).alias(
            "minutes_apart"
        ),
    )
    buyers = customers.select(
        F.col("id").alias("customer_id"), LENIENT.customer_type().alias("buyer")
    )
    return lookup_join(groups, buyers, ["customer_id"], skew_from=sales)


def _features() -> list[Column]:
    return [
        flag(F.col("vehicles") < F.col("rows_with_vin")),
        flag(F.col("rows_with_vin") < F.col("sale_rows")),
        flag(F.col("vin_edits") <= 2),
        flag(F.col("prices_differ")),
        flag(F.col("buyer") == "COMPANY"),
        F.log("sale_rows"),
        F.log1p(F.coalesce("minutes_apart", F.lit(0))),
    ]
