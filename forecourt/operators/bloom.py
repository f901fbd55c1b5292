"""A distributed Bloom filter, stored as a DataFrame so that it can scale beyond one machine.

This is a split-block filter (Putze, Sanders and Singler, 2007): a key hashes to one row and sets one
bit in each of the row's eight 64-bit words. It is built with an aggregation and probed with a join.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Gives a false positive rate of about 0.2%.
BITS_PER_KEY = 14
_WORD_COLUMNS = [f"word_{i}" for i in range(8)]


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a filter of the non-null keys, with ``block``, ``blocks`` (block count) and word columns."""
    keys = df.select(key).dropna()
    distinct_count = keys.agg(F.approx_count_distinct(key)).first()[0]
    num_blocks = max(
        1, math.ceil(distinct_count * BITS_PER_KEY / (64 * len(_WORD_COLUMNS)))
    )
    words = [F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    return (
        keys.groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(*words)
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def filter_definitely_absent(
    df: DataFrame, key: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose key is definitely not in the filter. Expects one row per key."""
    first_block = bloom_filter.select("blocks").first()
    if first_block is None:
        return df
    unset_bit_checks = [
        F.col(word).bitwiseAND(mask) == 0 for word, mask in _bit_masks(key).items()
    ]
    return (
        df.withColumn("block", _block_index(key, first_block.blocks))
        .join(bloom_filter, "block", "left")
        .filter(reduce(Column.__or__, unset_bit_checks, F.isnull("blocks")))
        .select(df.columns)
    )


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's single-bit mask per word, each from six bits of a second, independent hash."""
    digest = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")
    return {
        word: F.call_function(
            "shiftleft", one, F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        )
        for i, word in enumerate(_WORD_COLUMNS)
    }
