"""Bloom filters built from SQL expressions, for prefiltering rows without a shuffle.

A key sets three bits in one 64-bit word, so a probe is a single broadcast join. A filter is capped at
``max_words`` words: a larger one is folded by OR-ing words together. This passes more false positives
to the exact step downstream, but never causes false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.sources.scratch import materialize_summary

# 32 MB of word indexes and bits, which keeps the false positive rate under 10% for up to 25 million keys.
MAX_WORDS = 1 << 21
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter of ``size`` words, storing the non-zero ones as ``_word`` and ``_bits``."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: str, max_words: int = MAX_WORDS) -> BloomFilter:
        """Build a filter containing every key in ``df``."""
        masks = df.select(
            _word_index(key, max_words).alias("_word"), _key_mask(key).alias("_bits")
        )
        return cls._merge(masks, max_words)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: str, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter containing every key that occurs more than once.

        All keys are first hashed into a distributed filter sized at one word per row. The bits that
        are set more than once there form the returned filter.
        """
        full_size = _next_power_of_two(df.count())
        size = min(full_size, _next_power_of_two(max_words + 1) // 2)
        key_bits = df.select(
            _word_index(key, full_size).alias("word"),
            F.explode(F.array(*_bit_positions(key))),
        )
        repeated_bits = (
            key_bits.groupBy("word", "col").count().filter(F.col("count") > 1)
        )
        masks = repeated_bits.select(
            (F.col("word") % size).alias("_word"),
            _bit_mask(F.col("col")).alias("_bits"),
        )
        return cls._merge(masks, size)

    @classmethod
    def _merge(cls, masks: DataFrame, size: int) -> BloomFilter:
        return cls(
            materialize_summary(
                masks.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
            ),
            size,
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows by key into (possibly present, definitely absent), without a shuffle."""
        probed = df.join(
            F.broadcast(self.words),
            _word_index(key, self.size) == F.col("_word"),
            "left",
        )
        might_contain = (
            F.col("_bits").bitwiseAND(_key_mask(key)).eqNullSafe(_key_mask(key))
        )
        return probed.filter(might_contain).drop("_word", "_bits"), probed.filter(
            ~might_contain
        ).drop("_word", "_bits")


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _word_index(key: str, size: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 6 * _BITS_PER_KEY) % size


def _bit_positions(key: str) -> list[Column]:
    return [
        F.shiftright(F.xxhash64(key), 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]


def _bit_mask(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def _key_mask(key: str) -> Column:
    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(_bit_mask, _bit_positions(key))
    )
