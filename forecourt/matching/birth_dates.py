"""Parse birth dates from free-form text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import empty_to_null, trim_whitespace
from forecourt.rules import PLACEHOLDER_BIRTH_DATE, parse_free_form_birth_date


def parse_free_form_birth_dates(customers: DataFrame) -> DataFrame:
    """Return each customer's raw ``dob_text`` and parsed ``dob``.

    Any value the lenient rules accept parses to the same date here. ``reading`` holds the order of the
    date components, or the failure reason: ``missing``, ``filler`` or ``unreadable``. Two-digit years
    resolve to no later than the registration year, or the current year if that is unknown.
    """
    text = empty_to_null(trim_whitespace("dob"))
    failure_reason = (
        F.when(text.isNull(), "missing")
        .when(text == PLACEHOLDER_BIRTH_DATE, "filler")
        .otherwise("unreadable")
    )
    return customers.withColumn("read", parse_free_form_birth_date()).select(
        "id",
        F.col("dob").alias("dob_text"),
        F.col("read.date").alias("dob"),
        F.coalesce("read.reading", failure_reason).alias("reading"),
    )
