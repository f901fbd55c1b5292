"""Joins that prefilter rows with a Bloom filter to reduce shuffle volume."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.operators.screening import MAX_WORDS, BloomFilter

__all__ = ["MAX_WORDS", "BloomFilter", "sparse_join", "texts_for"]


def sparse_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join wide rows to a materialized table with a low match rate, shuffling only candidate matches.

    ``how`` is ``inner``, ``left_semi``, ``left`` or ``left_anti``.
    """
    candidates, unmatched = BloomFilter.of(lookup_df, key).split(df, key)
    joined = candidates.join(lookup_df, key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def texts_for(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text row per ``doc`` in ``df``, plus any Bloom filter false positives."""
    return BloomFilter.of(df, "doc").split(texts, "doc")[0].dropDuplicates(["doc"])
