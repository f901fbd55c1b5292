"""Duplicate key detection. Null keys compare as equal.

Groups are counted with an aggregation, since a window would sort all rows of a key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import flag
from forecourt.operators.joins import lookup_join
from forecourt.operators.skew import with_accurate_size


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``copies``.

    The result is usually small, so its size is measured to let joins broadcast it and avoid a shuffle.
    """
    return with_accurate_size(
        df.groupBy(*keys).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Add a flag that is 1 on every row with a duplicate key, including the first occurrence."""
    with_counts = lookup_join(df, find_duplicate_keys(df, keys), keys, nulls_match=True)
    return with_counts.withColumn(flag_col, flag(F.col("copies").isNotNull())).drop(
        "copies"
    )


def keep_unique_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the rows whose key occurs exactly once, using a single shuffle."""
    non_key_aggs = [
        F.first(column).alias(column) for column in df.columns if column not in keys
    ]
    grouped = df.groupBy(*keys).agg(F.count("*").alias("_copies"), *non_key_aggs)
    return grouped.filter(F.col("_copies") == 1).select(df.columns)
