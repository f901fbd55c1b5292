"""Skew-aware joins for tables in which one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle, which
an aggregated lookup table does not. These joins therefore salt hot keys explicitly. Detecting hot keys
requires a scan of the key column; if the input is expensive to compute, pass its stored source table
as ``skew_from`` to scan that instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from forecourt.operators.rows import union_by_name
from forecourt.operators.screening import BloomFilter
from forecourt.operators.skew import HotKeys, fits_broadcast, with_accurate_size


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key, preserving column order.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A table under the session's
    broadcast threshold is broadcast. A larger one is shuffled, with hot keys salted and their
    lookup rows replicated for every salt value.
    """
    join_keys = list(on)
    if not fits_broadcast(table):
        if hot_keys := HotKeys.find(rows if skew_from is None else skew_from, on):
            rows = rows.withColumn("_slice", hot_keys.own_slice(rows))
            table = table.withColumn("_slice", hot_keys.every_slice())
            join_keys.append("_slice")

    right_aliases = {key: f"_partner_{key}" for key in join_keys}
    condition = [
        F.equal_null(key, right_key) if nulls_match else F.col(key) == F.col(right_key)
        for key, right_key in right_aliases.items()
    ]
    joined = rows.join(table.withColumnsRenamed(right_aliases), condition, how)
    return joined.drop("_slice", *right_aliases.values())


def fan_out(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    skew_from: DataFrame | None = None,
    count_as: str | None = None,
    details: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a table with any number of rows per key; either side may have hot keys.

    A hot key is salted on one side, and its rows on the other side are replicated for every salt value.
    With ``count_as``, identical rows of ``table`` are deduplicated, with their count in that column.
    ``details``, a second table with one or a few rows per key, is left-joined without an extra shuffle of ``rows``.
    """
    table = table.dropna(subset=key)
    is_counted = False
    if count_as and (fits_broadcast(table) or HotKeys.find(table, [key])):
        # A key that is hot only because of duplicate rows needs no salting once they are aggregated.
        table = with_accurate_size(_count_identical_rows(table, count_as))
        is_counted = True
    if details is not None and (fits_broadcast(table) or fits_broadcast(details)):
        rows = lookup_join(rows, details, [key], skew_from=skew_from)
        details = None
    if fits_broadcast(table):
        return rows.join(table, key, "left")

    left_hot_keys = HotKeys.find(rows if skew_from is None else skew_from, [key])
    right_hot_keys = HotKeys.find(table, [key])
    join_keys = [key]
    table = table.withColumn("_matched", F.lit(True))
    left_salt = left_hot_keys.own_slice(rows)
    right_salt = right_hot_keys.own_slice(table)
    for salt_col, hot_keys, left_expr, right_expr in (
        ("_row_slice", left_hot_keys, left_salt, left_hot_keys.every_slice()),
        ("_table_slice", right_hot_keys, right_hot_keys.every_slice(), right_salt),
    ):
        if hot_keys:
            rows = rows.withColumn(salt_col, left_expr)
            table = table.withColumn(salt_col, right_expr)
            details = (
                None
                if details is None
                else details.withColumn(salt_col, hot_keys.every_slice())
            )
            join_keys.append(salt_col)
    if count_as and not is_counted:
        # Repartition by the join keys first so that the aggregation and the join share one shuffle.
        table = _count_identical_rows(table.repartition(*join_keys), count_as)
    if details is not None:
        rows = rows.join(details, join_keys, "left")
    # A key that is hot on the right always has matches, so drop unmatched rows from its empty salt buckets.
    joined = rows.join(table, join_keys, "left").filter(
        F.isnotnull("_matched") | ~right_hot_keys.is_hot()
    )
    return joined.drop(*join_keys[1:], "_matched")


def _count_identical_rows(rows: DataFrame, count_col: str) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(count_col))


def flag_matches(
    rows: DataFrame,
    keys_df: DataFrame,
    flag_col: str,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Left-join wide rows to one column of string keys using ``join_fn``; ``flag_col`` is true on a match.

    A row with exactly one match only gains the flag, which needs no shuffle. If both sides are large,
    only their keys are shuffled to find those with zero or multiple matches. A Bloom filter of these
    keys then selects the rows on each side that go through the join.
    """
    (key,) = keys_df.columns
    flagged_keys = keys_df.withColumn(flag_col, F.lit(True))
    # Strings that are equal under a collation hash differently, so a Bloom filter cannot be used for them.
    is_plain_string = (
        rows.schema[key].dataType == keys_df.schema[key].dataType == StringType()
    )
    if not is_plain_string or fits_broadcast(flagged_keys) or fits_broadcast(rows):
        return join_fn(rows, flagged_keys)

    match_counts = (
        union_by_name([rows.select(key), flagged_keys])
        .groupBy(key)
        .agg(F.count(flag_col).alias("_partners"))
    )
    join_filter = BloomFilter.of(
        match_counts.filter((F.col("_partners") != 1) | F.isnull(key)), key
    )
    to_join, single_matches = join_filter.split(rows, key)
    return union_by_name(
        [
            join_fn(to_join, join_filter.split(flagged_keys, key)[0]),
            single_matches.withColumn(flag_col, F.lit(True)),
        ]
    )


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    *,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the version of its key that is effective on its ``date_col``.

    ``versions`` has the key, a date ``valid_from`` and a struct ``version``; ties on a date resolve to
    the maximum version. Adds ``version``, null if none is effective yet, and ``has_versions``.

    Rows and versions are sorted together in one window per key, so each row gets at most one version.
    A hot key is salted into several window partitions, each with a subset of its rows and all of its
    versions (at most one per day).
    """
    versions = (
        versions.dropna(subset=[key, "valid_from"])
        .groupBy(key, F.col("valid_from").alias(date_col))
        .agg(F.max("version").alias("version"))
    )
    hot_keys = HotKeys.find(rows if skew_from is None else skew_from, [key])
    events = rows.withColumns(
        {"_slice": hot_keys.own_slice(rows), "_is_row": F.lit(True)}
    ).unionByName(
        versions.withColumn("_slice", hot_keys.every_slice()).withColumn(
            "_is_row", F.lit(False)
        ),
        allowMissingColumns=True,
    )
    window = Window.partitionBy(key, "_slice").orderBy(date_col, "_is_row")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        events.withColumns(
            {
                "version": F.last("version", ignorenulls=True).over(running_window),
                "has_versions": F.count("version").over(full_window) > 0,
            }
        )
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )
