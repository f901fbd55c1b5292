"""Row-level data quality findings for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import (
    empty_to_null,
    normalize_lower_collapsed,
    trim_whitespace,
    normalize_upper,
)
from forecourt.operators.duplicates import find_duplicate_keys
from forecourt.operators.joins import as_of_join, lookup_join
from forecourt.operators.ordering import lower_median
from forecourt.operators.skew import with_accurate_size
from forecourt.plans.cleaning import find_unparseable_prices
from forecourt.rules import (
    DUPLICATE_KEY,
    PLACEHOLDER_BIRTH_DATE,
    LENIENT,
    STRICT,
    CleaningRules,
)

# A price above or below its model's yearly median by more than this factor is treated as a data entry error.
OUTLIER_FACTOR = 5

SALE_REPORT_COLUMNS = ["vin", *DUPLICATE_KEY, "price"]
TICKET_REPORT_COLUMNS = ["service_ticket", "vin", "customer_id", "model"]


def find_duplicate_sales(
    sales: DataFrame,
    rules: CleaningRules = LENIENT,
    duplicate_keys: DataFrame | None = None,
) -> DataFrame:
    """Find the sales that the clean table flags as suspected duplicates, reusing ``duplicate_keys`` if given."""
    duplicate_keys = (
        find_duplicate_keys(sales, DUPLICATE_KEY)
        if duplicate_keys is None
        else duplicate_keys
    )
    duplicate_sales = lookup_join(
        sales, duplicate_keys, DUPLICATE_KEY, "left_semi", nulls_match=True
    )
    return duplicate_sales.withColumn("price", rules.price()).select(
        SALE_REPORT_COLUMNS
    )


def find_orphan_tickets(
    tickets: DataFrame, sales: DataFrame, rules: CleaningRules = LENIENT
) -> DataFrame:
    """Find the tickets whose VIN has no matching sale."""
    report_df = tickets.select(TICKET_REPORT_COLUMNS)
    sold_vins = sales.select("vin").distinct()
    return lookup_join(
        report_df, sold_vins, ["vin"], "left_anti", nulls_match=not rules.joins_sales
    )


def find_misclassified_companies(customers: DataFrame) -> DataFrame:
    """Find customers classified as individuals in the marts whose name contains a ``legal_form``.

    The legal form may be a prefix or suffix, and may have extra whitespace or dots, e.g. ``Maju, P.T.``
    """
    legal_form_pattern = "|".join(LENIENT.company_prefixes).lower()
    normalised_name = F.regexp_replace(
        normalize_lower_collapsed("name"), r"(?<=\b\p{L})\.(?=\p{L}\b)", ""
    )
    prefix = F.regexp_extract(
        normalised_name, rf"\A({legal_form_pattern})[ .,]+[^ .,]", 1
    )
    suffix = F.regexp_extract(
        normalised_name, rf"[^ ,][ ,]+({legal_form_pattern})\.?\z", 1
    )
    legal_form = F.upper(F.coalesce(empty_to_null(prefix), empty_to_null(suffix)))
    individuals = customers.filter(STRICT.customer_type() == "INDIVIDUAL")
    return individuals.select("id", "name", legal_form.alias("legal_form")).dropna(
        subset="legal_form"
    )


def rejected_values(
    customers: DataFrame, sales: DataFrame, rules: CleaningRules = LENIENT
) -> DataFrame:
    """Find the birth dates and prices that cleaning sets to null. Blank birth dates are not reported."""

    def format_findings(
        df: DataFrame,
        table_name: str,
        key_column: str,
        value_column: str,
        reason: Column,
    ) -> DataFrame:
        return df.select(
            F.lit(table_name).alias("table_name"),
            F.col(key_column).cast("string").alias("row_key"),
            F.lit(value_column).alias("column_name"),
            F.col(value_column).alias("raw_value"),
            reason.alias("reason"),
        )

    unparseable = F.lit("unparseable")
    rejected_dobs = customers.filter(
        (trim_whitespace("dob") != "") & rules.birth_date().isNull()
    )
    dob_reason = F.when(
        trim_whitespace("dob") == PLACEHOLDER_BIRTH_DATE, "sentinel"
    ).otherwise(unparseable)
    return format_findings(
        rejected_dobs, "customers_raw", "id", "dob", dob_reason
    ).union(
        format_findings(
            find_unparseable_prices(sales, rules),
            "sales_raw",
            "vin",
            "price",
            unparseable,
        )
    )


def find_price_outliers(sales: DataFrame, rules: CleaningRules = LENIENT) -> DataFrame:
    """Find prices that parse but are implausible, e.g. cents read as extra digits or amounts in thousands."""
    parsed_df = sales.dropna(subset=["model", "invoice_date"]).select(
        "vin",
        "model",
        "invoice_date",
        rules.price().alias("price"),
        F.year("invoice_date").alias("year"),
    )
    medians = with_accurate_size(
        lower_median(parsed_df, ["model", "year"], "price", "median_price")
    )
    # Cast to decimal because multiplying a 64-bit price can overflow.
    price, median = (
        F.col(name).cast("decimal(19, 0)") for name in ("price", "median_price")
    )
    finding = (
        F.when(price <= 0, "not_positive")
        .when(price > median * OUTLIER_FACTOR, "too_high")
        .when(price * OUTLIER_FACTOR < median, "too_low")
    )
    flagged_df = lookup_join(parsed_df, medians, ["model", "year"]).withColumn(
        "finding", finding
    )
    return flagged_df.dropna(subset="finding").drop("year")


def find_ticket_mismatches(tickets: DataFrame, sales: DataFrame) -> DataFrame:
    """Find tickets that predate the sale, or differ in customer or model from the sale as of the service date."""
    sale_struct = F.struct("invoice_date", "created_at", "customer_id", "model")
    sale_versions = sales.select(
        "vin", F.col("invoice_date").alias("valid_from"), sale_struct.alias("version")
    )
    visits = tickets.select(
        "service_ticket", "vin", "service_date", "customer_id", "model"
    )
    visits = visits.dropna(subset=["vin", "service_date"])
    finding = (
        F.when(F.isnull("version"), "before_sale")
        .when(F.col("customer_id") != F.col("version.customer_id"), "other_customer")
        .when(
            normalize_upper("model") != normalize_upper("version.model"), "other_model"
        )
    )
    return (
        as_of_join(visits, sale_versions, "vin", "service_date")
        .filter("has_versions")
        .select(
            *visits.columns,
            F.col("version.customer_id").alias("owner_id"),
            F.col("version.model").alias("sold_model"),
            "version.invoice_date",
            finding.alias("finding"),
        )
        .dropna(subset="finding")
    )
