"""Null-safe conditions that never evaluate to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def isin_null_safe(column: Column, values: Sequence) -> Column:
    """Test membership like ``isin``, treating null as a regular value."""
    is_match = column.isin([value for value in values if value is not None])
    return (
        column.isNull() | is_match if None in values else column.isNotNull() & is_match
    )
