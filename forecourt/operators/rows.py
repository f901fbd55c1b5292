"""Helpers to union, deduplicate, aggregate and diff rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import folded


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's maximum row (nulls lowest), plus ``extra_aggs``.

    Unlike a ranking window, this is partially aggregated before the shuffle and supports streaming.
    """
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_greatest"), *extra_aggs
    )
    return grouped.select(*keys, "_greatest.*", *grouped.columns[len(keys) + 1 :])


def sum_by(
    df: DataFrame,
    keys: Sequence[Column | str],
    text_cols: Sequence[str],
    agg_expr: Column,
    fold_text: bool,
) -> DataFrame:
    """Aggregate by ``keys`` and ``text_cols``. With ``fold_text``, text columns are grouped ignoring case
    and accents, and each takes its minimum original value in the group."""
    if not fold_text:
        return df.groupBy(*keys, *text_cols).agg(agg_expr)
    folded_cols = {f"_folded_{name}": folded(name) for name in text_cols}
    spellings = [F.min(name).alias(name) for name in text_cols]
    return (
        df.withColumns(folded_cols)
        .groupBy(*keys, *folded_cols)
        .agg(*spellings, agg_expr)
        .drop(*folded_cols)
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with its count in ``new`` (``copies``) and the ``delta``."""
    signed_rows = union_by_name(
        [old.withColumn("_sign", F.lit(-1)), new.withColumn("_sign", F.lit(1))]
    )
    return (
        signed_rows.groupBy(*old.columns)
        .agg(
            F.count_if(F.col("_sign") > 0).alias("copies"),
            F.sum("_sign").alias("delta"),
        )
        .filter(F.col("delta") != 0)
    )
