"""File name checks, header validation and record parsing for incoming address files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import flag
from forecourt.functions.csv_text import has_unclosed_quote, split_fields, unquote
from forecourt.functions.dates import parse_date, parse_timestamp
from forecourt.functions.numbers import parse_integer
from forecourt.operators.joins import lookup_join
from forecourt.plans.addresses import normalise_address_parts
from forecourt.schemas import ADDRESS_FILE

FILE_PREFIX = "customer_address_"
FILE_SUFFIX = ".csv"

# Strings that export tools write for a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_TYPED_FIELDS = {
    "id": parse_integer,
    "customer_id": parse_integer,
    "created_at": parse_timestamp,
}


def daily_file_name(day: date) -> str:
    return f"{FILE_PREFIX}{day:%Y%m%d}{FILE_SUFFIX}"


def is_address_file(name: str) -> bool:
    return name.startswith(FILE_PREFIX) and name.endswith(FILE_SUFFIX)


def has_address_file_name(column: str) -> Column:
    return F.col(column).startswith(FILE_PREFIX) & F.col(column).endswith(FILE_SUFFIX)


def extract_feed_date(column: str) -> Column:
    """Extract the date from a daily file name; null if the name does not match the pattern."""
    affix_length = len(FILE_PREFIX) + len(FILE_SUFFIX)
    date_text = F.substring(
        column, len(FILE_PREFIX) + 1, F.length(column) - affix_length
    )
    return F.when(has_address_file_name(column), parse_date(date_text, ["yyyyMMdd"]))


def validate_headers(files: DataFrame) -> DataFrame:
    """Validate each file's ``header_line`` against the required column names, using exact matching.

    Adds ``field_count``, the required columns' ``positions`` (1-based, or 0 if missing),
    ``missing_columns`` as a comma-separated string, ``extra_columns`` and ``is_reordered``. A header
    with an unclosed quote is flagged ``is_open`` and treated as having no columns.
    """
    header_line = F.regexp_replace("header_line", r"\A\ufeff|\r\z", "")
    has_open_quote = has_unclosed_quote(header_line)
    column_names = F.when(
        (header_line != "") & ~has_open_quote,
        F.transform(split_fields(header_line), unquote),
    ).otherwise(F.array())
    required_columns = F.lit(ADDRESS_FILE.columns)
    header = F.col("header")
    positions = F.col("positions")
    missing_columns = F.array_except(required_columns, header)
    extra_columns = F.filter(
        header, lambda name: ~F.array_contains(required_columns, name)
    )
    return (
        files.withColumns({"header": column_names, "is_open": has_open_quote})
        .withColumn(
            "positions",
            F.transform(
                required_columns,
                lambda name: F.array_position(header, name).cast("int"),
            ),
        )
        .withColumns(
            {
                "field_count": F.size(header),
                "missing_columns": F.array_join(missing_columns, ","),
                "extra_columns": F.size(extra_columns),
                "is_reordered": flag(
                    (F.size(missing_columns) == 0)
                    & (positions != F.sort_array(positions))
                ),
            }
        )
        .drop("header")
    )


def parse_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse raw records from files with all required columns: map fields by name, cast and normalise.

    Returns ``source_file``, ``position`` and the schema columns. Malformed records also have a
    ``reason`` and keep their ``record_text``; both are null for valid records.
    """
    file_layouts = headers.select("file_name", "field_count", "positions")
    split_df = lookup_join(records, file_layouts, ["file_name"], "inner").withColumn(
        "fields", split_fields("record_text")
    )
    fields_df = split_df.withColumns(
        {
            name: unquote(F.try_element_at("fields", F.col("positions")[index]))
            for index, name in enumerate(ADDRESS_FILE.columns)
        }
    )
    null_markers = F.lit(list(NULL_MARKERS))
    fields_df = fields_df.withColumns(
        {
            name: F.when(~F.array_contains(null_markers, F.col(name)), F.col(name))
            for name in ADDRESS_FILE.columns
        }
    )
    typed_df = fields_df.withColumns(
        {f"typed_{name}": parse(F.col(name)) for name, parse in _TYPED_FIELDS.items()}
    )

    reason = F.when(F.size("fields") > F.col("field_count"), "too_many_fields")
    for name in _TYPED_FIELDS:
        reason = reason.when(
            F.isnotnull(name) & F.isnull(f"typed_{name}"), f"bad_{name}"
        )
    reason = reason.when(has_unclosed_quote(F.col("record_text")), "unclosed_quote")

    column_exprs = {name: F.col(f"typed_{name}") for name in _TYPED_FIELDS}
    for name, expr in normalise_address_parts().items():
        column_exprs[name] = F.substring(expr, 1, ADDRESS_FILE.widths[name])
    return typed_df.withColumn("reason", reason).select(
        F.col("file_name").alias("source_file"),
        "position",
        *[column_exprs[name].alias(name) for name in ADDRESS_FILE.columns],
        "reason",
        F.when(F.isnotnull("reason"), F.col("record_text")).alias("record_text"),
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnull("reason")).select(
        *ADDRESS_FILE.columns, "source_file"
    )


def get_malformed_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnotnull("reason")).select(
        "source_file", "record_text", "reason"
    )


def deduplicate_by_id(parsed_df: DataFrame) -> DataFrame:
    """Keep the first valid record per file and id, treating null ids as equal."""
    value_columns = [name for name in ADDRESS_FILE.columns if name != "id"]
    return (
        parsed_df.filter(F.isnull("reason"))
        .groupBy("source_file", "id")
        .agg(F.min_by(F.struct(*value_columns), "position").alias("first"))
        .select("id", "first.*", "source_file")
    )


def filter_new_records(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming rows, one per ``source_file`` and ``id``, whose key is not already stored."""
    join_key = F.struct("source_file", "id")
    existing_keys = existing_df.select(join_key.alias("stored_key")).distinct()
    return incoming_df.join(existing_keys, join_key == F.col("stored_key"), "left_anti")
