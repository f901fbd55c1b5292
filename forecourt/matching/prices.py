"""Parse price formats that the cleaning rules do not support."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import normalize_lower_collapsed
from forecourt.plans.cleaning import find_unparseable_prices
from forecourt.rules import STRICT

# Indonesian words for thousand, million and billion, with their abbreviations.
UNIT_MULTIPLIERS = {"rb|ribu": 10**3, "jt|juta": 10**6, "miliar|milyar": 10**9}

# Matches a currency prefix or suffix, and the ",-" that means zero cents.
_CURRENCY_AFFIX_PATTERN = r"\A(rp\.?|idr) ?|(,-)? ?(idr|rupiah)?\z"


def repair_prices(sales: DataFrame) -> DataFrame:
    """Return sales whose price the marts cannot parse, with a ``repaired_price`` where unambiguous.

    ``notation`` names the format of the amount, ignoring any currency. Cents are dropped.
    """
    amount = F.col("amount")
    prices = []
    notations = []
    for notation, (pattern, value) in _build_notation_parsers(amount).items():
        is_match = amount.rlike(rf"\A{pattern}\z")
        prices.append(F.when(is_match, value.try_cast("long")))
        notations.append(F.when(is_match, notation))
    return (
        find_unparseable_prices(sales, STRICT)
        .withColumn(
            "amount",
            F.regexp_replace(
                normalize_lower_collapsed("price"), _CURRENCY_AFFIX_PATTERN, ""
            ),
        )
        .select(
            "vin",
            "model",
            "invoice_date",
            F.col("price").alias("price_text"),
            F.coalesce(*prices).alias("repaired_price"),
            F.coalesce(*notations).alias("notation"),
        )
    )


def _build_notation_parsers(amount: Column) -> dict[str, tuple[str, Column]]:
    """Map each notation to its regex and value expression. The patterns are mutually exclusive."""
    integer_digits = F.regexp_replace(amount, r"[.,]\d\d?\z|[., ]", "")
    number = F.replace(
        F.regexp_extract(amount, r"\A[\d.,]+(e\+?\d+)?", 0), F.lit(","), F.lit(".")
    )
    number = number.try_cast("decimal(24, 4)")
    multiplier = F.coalesce(
        *[
            F.when(amount.rlike(pattern), factor)
            for pattern, factor in UNIT_MULTIPLIERS.items()
        ]
    )
    return {
        "whole": (r"-?(\d+|\d{1,3}([., ])\d{3}(\2\d{3})*)", integer_digits),
        "with_cents": (
            r"-?(\d+[.,]|\d{1,3}(\.\d{3})+,|\d{1,3}(,\d{3})+\.)\d\d?",
            integer_digits,
        ),
        "scientific": (r"\d([.,]\d+)?e\+?\d\d?", number),
        "in_words": (
            rf"\d+([.,]\d\d?)? ?({'|'.join(UNIT_MULTIPLIERS)})",
            number * multiplier,
        ),
    }
