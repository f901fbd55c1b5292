"""Validate declared table constraints, which Parquet itself does not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.errors import ConstraintError
from forecourt.schemas import Table


def violations(table: Table) -> dict[str, Column]:
    """Map each rule name, such as ``vin_null`` or ``vin_too_long``, to its violation predicate."""
    rules = {}
    for field in table.fields:
        if field.required:
            rules[f"{field.name}_null"] = F.isnull(field.name)
        if field.width:
            rules[f"{field.name}_too_long"] = F.length(field.name) > field.width
    return rules


def broken_rules(table: Table) -> Column:
    """Return the comma-separated names of the rules that a row violates; empty for a valid row."""
    return F.concat_ws(
        ",",
        *[F.when(is_violated, name) for name, is_violated in violations(table).items()],
    )


def count_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per rule: ``rule_name``, total ``candidate_rows`` and the ``violations`` count."""
    rules = violations(table)
    counts = df.agg(
        F.count("*").alias("candidate_rows"),
        *[F.count_if(is_violated).alias(name) for name, is_violated in rules.items()],
    )
    per_rule = counts.unpivot("candidate_rows", list(rules), "rule_name", "violations")
    return per_rule.select("rule_name", "candidate_rows", "violations")


def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate key values with their total and distinct row counts."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return (
        distinct_rows.groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.isnull(key) | (F.col("row_count") > 1))
    )


def require_primary_key(df: DataFrame, table: Table) -> None:
    """Raise ``ConstraintError`` if the table declares a primary key that has null or duplicate values."""
    key = table.primary_key
    if key and (example := find_invalid_keys(df.select(key), key).first()):
        raise ConstraintError(
            f"{table.name}.{key} must be unique and not null,"
            f" but {example[key]} occurs in {example.row_count} row(s)"
        )
