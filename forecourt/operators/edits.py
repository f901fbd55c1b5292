"""Blocking keys for matching strings within one or two edits using an equi-join.

An edit inserts, deletes or replaces one code point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.operators.skew import fits_broadcast
from forecourt.sources.scratch import materialize

_NO_SLOT = -1


def half_blocking_keys(text_col: str, *scope_cols: str) -> Column:
    """Return four hashes per string; strings within one edit and with equal ``scope_cols`` share one.

    A single edit leaves either the prefix or the suffix intact. This is a cheap prefilter to run
    before ``explode_wildcard_keys`` and may produce false positives.
    """
    keys = []
    for longer_length in (F.length(text_col), F.length(text_col) + 1):
        prefix_length = F.shiftright(longer_length, 1)
        keys.append(
            F.xxhash64(*scope_cols, longer_length, F.left(text_col, prefix_length))
        )
        keys.append(
            F.xxhash64(
                *scope_cols,
                -longer_length,
                F.right(text_col, longer_length - prefix_length),
            )
        )
    return F.array(*keys)


def explode_wildcard_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Emit one row for each way to substitute or insert a single wildcard in the string.

    Two strings are within one edit if and only if they share ``slot`` (the wildcard position) and
    ``rest`` (the remaining characters). All strings with the same key therefore match each other,
    and the number of distinct strings per key is at most the alphabet size plus one.
    """
    variant, position = F.col("_way"), F.col("slot")
    return (
        df.withColumn("_way", F.explode(F.sequence(F.lit(0), 2 * F.length(text_col))))
        .withColumn("slot", F.shiftright(variant, 1))
        .withColumn(
            "rest",
            F.when(variant % 2 == 0, F.col(text_col)).otherwise(
                _delete_char_at(text_col, position)
            ),
        )
        .drop("_way")
    )


def _delete_char_at(text_col: str, position: Column) -> Column:
    """Delete the character at a zero-based position; ``_NO_SLOT`` leaves the string unchanged."""
    return F.concat(F.left(text_col, position), F.substr(text_col, position + 2))


def nearest_within_one_edit(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Find the nearest ``entry`` for each ``text``. Both inputs hold distinct values and may be large.

    Returns ``text``, ``distance`` (0 or 1), the number of ``candidates`` at that distance and the
    minimum candidate as ``entry``. Strings without a candidate are omitted. The join yields only
    true matches, and the number of matches per key is bounded by the alphabet size.
    """
    position = F.col("slot")
    remainder = F.col("rest")
    no_position = F.lit(_NO_SLOT)
    # Entries are the larger side, so index each full entry once rather than per insertion position.
    index = entries.withColumn(
        "slot", F.explode(F.sequence(no_position, F.length("entry") - 1))
    )
    index = index.select(
        "entry", F.xxhash64(position, _delete_char_at("entry", position)).alias("key")
    )
    full_entry_key = F.when(
        (remainder != F.col("text")) | (position == 0),
        F.xxhash64(no_position, remainder),
    )
    probes = explode_wildcard_keys(texts, "text").select(
        "text",
        F.explode(F.array(F.xxhash64(position, remainder), full_entry_key)).alias(
            "key"
        ),
    )
    # The planner's size estimate ignores rows added by explode, so it might broadcast far too much data.
    probes = materialize(probes.dropna())
    per_distance = (
        index.join(
            probes.hint("broadcast" if fits_broadcast(probes) else "merge"), "key"
        )
        .groupBy("text", F.levenshtein("text", "entry").alias("distance"))
        .agg(
            F.count_distinct("entry").alias("candidates"), F.min("entry").alias("entry")
        )
        .filter(F.col("distance") <= 1)
    )
    nearest = F.min(F.struct("distance", "candidates", "entry")).alias("nearest")
    return per_distance.groupBy("text").agg(nearest).select("text", "nearest.*")


def fuzzy_match_dictionary(
    texts: DataFrame, dictionary: DataFrame, max_edits: int
) -> DataFrame:
    """Join each distinct ``text`` to every dictionary row whose ``entry`` is within ``max_edits``.

    Each string is split into ``max_edits + 1`` segments. A matching entry must contain one segment
    unchanged and near its original position, so ``distance`` is computed only for those entries.
    """
    length = F.col("_length")
    segment_id = F.col("_number")
    segment_ids = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    offsets = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))
    start = F.floor(length * segment_id / (max_edits + 1)).cast("int")
    segment_length = (
        F.floor(length * (segment_id + 1) / (max_edits + 1)).cast("int") - start
    )
    join_keys = ["_length", "_number", "_piece"]

    segments = texts.select(
        "text", F.length("text").alias("_length"), segment_ids.alias("_number")
    )
    segments = segments.withColumn(
        "_piece", F.substring("text", start + 1, segment_length)
    )
    index = (
        dictionary.withColumn("_growth", offsets)
        .withColumn("_length", F.length("entry") + F.col("_growth"))
        .withColumn("_number", segment_ids)
        .withColumn("_shift", offsets)
        .filter(start + F.col("_shift") >= 0)
        .withColumn(
            "_piece", F.substring("entry", start + F.col("_shift") + 1, segment_length)
        )
        .select(*join_keys, *dictionary.columns)
        .distinct()
    )
    return (
        lookup_join(segments, materialize(index), join_keys, "inner")
        .select(
            "text",
            *dictionary.columns,
            F.levenshtein("text", "entry").alias("distance"),
        )
        .filter(F.col("distance") <= max_edits)
        .distinct()
    )
