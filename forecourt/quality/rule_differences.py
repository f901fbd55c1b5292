"""Comparison of the values produced by the strict and lenient cleaning rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import flag
from forecourt.operators.rows import union_by_name
from forecourt.rules import LENIENT, STRICT, CleaningRules


def compare_rule_sets(
    customers: DataFrame, sales: DataFrame, tickets: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return one row per raw row and column where the rule sets differ, with both values as strings."""
    # Non-null VINs get the same orphan flag under both rule sets, so no join is needed.
    is_null_vin = F.isnull("vin")
    tickets = tickets.filter(is_null_vin).withColumn(
        "is_sold", sales.filter(is_null_vin).exists()
    )

    def flag_orphan(rules: CleaningRules) -> Column:
        return F.lit(1) if rules.joins_sales else flag(~F.col("is_sold"))

    customer_transforms = {
        "dob": CleaningRules.birth_date,
        "customer_type": CleaningRules.customer_type,
    }
    address_transforms = {
        "city": lambda rules: rules.place("city"),
        "province": lambda rules: rules.place("province"),
    }
    return union_by_name(
        [
            _find_differences(customers, "customers_raw", "id", customer_transforms),
            _find_differences(
                sales, "sales_raw", "vin", {"price": CleaningRules.price}
            ),
            _find_differences(
                tickets,
                "after_sales_raw",
                "service_ticket",
                {"is_orphan_vin": flag_orphan},
            ),
            _find_differences(
                addresses, "customer_addresses_raw", "id", address_transforms
            ),
        ]
    )


def count_customer_types(customers: DataFrame) -> DataFrame:
    """Count customers by type under each rule set, with the most frequent type first."""
    types = customers.select(
        STRICT.customer_type().alias("strict"), LENIENT.customer_type().alias("lenient")
    )
    return (
        types.unpivot([], None, "rule_set", "customer_type")
        .groupBy("rule_set", "customer_type")
        .agg(F.count("*").alias("customers"))
        .orderBy("rule_set", F.desc("customers"), "customer_type")
    )


def _find_differences(
    df: DataFrame,
    table_name: str,
    key: str,
    transforms: Mapping[str, Callable[[CleaningRules], Column]],
) -> DataFrame:
    comparisons = [
        F.struct(
            F.lit(column).alias("column_name"),
            transform(STRICT).cast("string").alias("strict_value"),
            transform(LENIENT).cast("string").alias("lenient_value"),
        )
        for column, transform in transforms.items()
    ]
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("row_key"),
        F.inline(F.array(*comparisons)),
    ).filter(~F.equal_null("strict_value", "lenient_value"))
