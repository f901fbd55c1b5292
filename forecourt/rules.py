"""The dealer's business rules: cleaning rule sets, price classes and service priorities."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.dates import parse_date
from forecourt.functions.free_dates import parse_free_form_date
from forecourt.functions.numbers import bucketize, parse_amount
from forecourt.functions.text import (
    WHITE_SPACE,
    folded,
    sentence_case,
    standardize_spelling,
    starts_with_word,
    trim_whitespace,
)

# Sales that match on these columns are suspected duplicates.
DUPLICATE_KEY = ("customer_id", "model", "invoice_date")

# Sentinel value that clerks enter for an unknown birth date.
PLACEHOLDER_BIRTH_DATE = "1900-01-01"

# Inclusive lower bound of each price class, in whole currency units.
PRICE_CLASSES = {"LOW": 100_000_000, "MEDIUM": 250_000_000, "HIGH": 400_000_000}

# Priority thresholds, in services per vehicle per year.
MED_PRIORITY_FROM = 5
HIGH_PRIORITY_ABOVE = 10

# Standard spellings of the most common place names.
STANDARD_PLACES = {
    "city": (
        "Jakarta Pusat",
        "Jakarta Utara",
        "Jakarta Selatan",
        "Jakarta Barat",
        "Jakarta Timur",
        "Tangerang Selatan",
    ),
    "province": ("DKI Jakarta", "Jawa Barat", "Jawa Tengah", "Jawa Timur"),
}


@dataclass(frozen=True)
class CleaningRules:
    """Rules for parsing and normalising raw values. Derive a variant with ``dataclasses.replace``.

    Attributes:
        date_layouts: accepted birth date formats, tried in order until one yields a valid date.
        trims_dates: whether birth dates are trimmed before parsing.
        company_prefixes: legal entity prefixes that identify a company name.
        price_separators: characters removed from anywhere in a price.
        price_padding: characters trimmed from both ends of a price.
        joins_sales: if set, a ticket fans out to one row per matching sale and a null VIN is
            always an orphan; otherwise each ticket stays one row and VIN matching is null-safe.
        unlisted_place_case: casing function for place names without a standard spelling; if None,
            addresses are kept exactly as ingested.
        reads_free_dates: whether to fall back to free-form parsing when no birth date format matches.
        folds_text: whether models, VINs and place names are compared ignoring case and accents.
    """

    date_layouts: tuple[str, ...]
    trims_dates: bool
    company_prefixes: tuple[str, ...]
    price_separators: str
    price_padding: str
    joins_sales: bool
    unlisted_place_case: Callable[[Column | str], Column] | None
    reads_free_dates: bool = False
    folds_text: bool = False

    def compared(self, column: str) -> Column:
        """Return the join and grouping key expression for a string column."""
        return folded(column) if self.folds_text else F.col(column)

    def birth_date(self, column: str = "dob") -> Column:
        text = trim_whitespace(column) if self.trims_dates else F.col(column)
        parsed_date = F.when(
            text != PLACEHOLDER_BIRTH_DATE, parse_date(text, self.date_layouts)
        )
        if self.reads_free_dates:
            return F.coalesce(parsed_date, parse_free_form_birth_date(column)["date"])
        return parsed_date

    def customer_type(self, column: str = "name") -> Column:
        is_company = starts_with_word(column, self.company_prefixes)
        return F.when(is_company, "COMPANY").otherwise("INDIVIDUAL")

    def price(self, column: Column | str = "price") -> Column:
        return parse_amount(column, self.price_separators, self.price_padding)

    def place(self, column: str) -> Column:
        """Normalise the spelling of the ``city`` or ``province`` column."""
        if self.unlisted_place_case is None:
            return F.col(column)
        match_key_fn = folded if self.folds_text else F.lower
        return standardize_spelling(
            column, STANDARD_PLACES[column], self.unlisted_place_case, match_key_fn
        )


# Rules used to build the marts.
STRICT = CleaningRules(
    date_layouts=("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy"),
    trims_dates=False,
    company_prefixes=("PT", "CV", "UD"),
    price_separators=".",
    price_padding=" ",
    joins_sales=True,
    unlisted_place_case=sentence_case,
)

# Rules used by the quality reports; they accept more input formats.
LENIENT = CleaningRules(
    date_layouts=("yyyy-M-d", "yyyy/M/d", "d/M/yyyy", "M/d/yyyy"),
    trims_dates=True,
    company_prefixes=("PT", "CV", "UD", "KOPERASI", "YAYASAN"),
    price_separators=".,",
    price_padding=WHITE_SPACE,
    joins_sales=False,
    unlisted_place_case=None,
)

# The strict rules, emulating a database with a case- and accent-insensitive collation.
FOLDED = replace(STRICT, folds_text=True)


def parse_free_form_birth_date(column: str = "dob") -> Column:
    """Parse a free-form birth date into a struct of ``date`` and ``reading``.

    Two-digit years resolve to no later than the year of ``created_at``, or the current year if it is null.
    """
    reference_date = F.coalesce(F.col("created_at").cast("date"), F.current_date())
    return parse_free_form_date(
        F.nullif(trim_whitespace(column), F.lit(PLACEHOLDER_BIRTH_DATE)), reference_date
    )


def price_class(column: str = "price") -> Column:
    """Classify a price as LOW, MEDIUM or HIGH, or UNKNOWN if it is null or below the lowest class."""
    return bucketize(F.col(column), PRICE_CLASSES, below="UNKNOWN")


def service_priority(column: str = "count_service") -> Column:
    """Map an actual or predicted yearly service count to HIGH, MED or LOW priority."""
    service_count = F.col(column)
    return (
        F.when(service_count > HIGH_PRIORITY_ABOVE, "HIGH")
        .when(service_count >= MED_PRIORITY_FROM, "MED")
        .otherwise("LOW")
    )
