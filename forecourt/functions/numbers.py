"""Integer parsing, aggregation and bucketing helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; anything else, even padding, yields null."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def parse_amount(text: Column | str, separators: str, padding: str) -> Column:
    """Parse an integer after removing all ``separators`` and trimming ``padding`` from both ends."""
    for separator in separators:
        text = F.replace(text, F.lit(separator))
    return parse_integer(
        F.trim(text) if padding == " " else F.btrim(text, F.lit(padding))
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def bucketize(value: Column, lower_bounds: Mapping[str, int], below: str) -> Column:
    """Return the label of the highest inclusive lower bound met, or ``below`` for smaller or null values."""
    label = F.lit(below)
    for name, bound in sorted(lower_bounds.items(), key=lambda item: item[1]):
        label = F.when(value >= bound, name).otherwise(label)
    return label
