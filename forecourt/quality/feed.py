"""Status reports for the address feed, built from its archive of delivered files and raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import flag
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import union_by_name
from forecourt.plans.address_files import (
    validate_headers,
    extract_feed_date,
    deduplicate_by_id,
    has_address_file_name,
    parse_records,
)
from forecourt.schemas import ADDRESS_FILE
from forecourt.sources.scratch import materialize


def check_headers(files: DataFrame, records: DataFrame) -> DataFrame:
    """Validate each delivered file's name and header, and report its record count."""
    return _summarise_files(files, records).select(
        "file_name",
        flag(has_address_file_name("file_name")).alias("is_address_file"),
        "missing_columns",
        "extra_columns",
        "is_reordered",
        "record_count",
    )


def build_feed_calendar(
    files: DataFrame, records: DataFrame, landed_df: DataFrame
) -> DataFrame:
    """Report each date from the first daily file to the last as MISSING, INCOMPLETE, NEW or SEEN."""
    feed_date = extract_feed_date("file_name")
    calendar = files.agg(
        F.sequence(F.min(feed_date), F.max(feed_date)).alias("days")
    ).select(F.explode("days").alias("feed_date"))
    stored_counts = (
        landed_df.groupBy("source_file")
        .count()
        .select(
            extract_feed_date("source_file").alias("feed_date"),
            F.col("count").alias("stored_rows"),
        )
    )
    status = (
        F.when(F.isnull("file_name"), "MISSING")
        .when(F.col("missing_columns") != "", "INCOMPLETE")
        .when(F.col("stored_rows") == 0, "NEW")
        .otherwise("SEEN")
    )
    return (
        calendar.join(
            _summarise_files(files, records).withColumn("feed_date", feed_date),
            "feed_date",
            "left",
        )
        .join(stored_counts, "feed_date", "left")
        .fillna(0, ["record_count", "stored_rows"])
        .select(
            "feed_date",
            status.alias("status"),
            F.datediff("arrived_at", "feed_date").alias("days_late"),
            "record_count",
            "stored_rows",
        )
    )


def preview_reload(
    files: DataFrame, records: DataFrame, landed_df: DataFrame
) -> DataFrame:
    """Count the ids a reload would add, change, remove or leave unchanged, per address file.

    Files that are missing required columns are skipped.
    """
    valid_files = (
        validate_headers(files)
        .filter(has_address_file_name("file_name"))
        .filter("missing_columns = ''")
    )
    parsed_df = parse_records(
        _drop_empty_records(records).withColumnRenamed("record_id", "position"),
        valid_files,
    )
    incoming_df = deduplicate_by_id(materialize(parsed_df))
    file_names = valid_files.select(F.col("file_name").alias("source_file"))
    existing_df = lookup_join(
        landed_df, file_names, ["source_file"], "left_semi"
    ).withColumn("is_stored", F.lit(True))

    row_values = F.struct(*ADDRESS_FILE.columns)
    change_type = (
        F.when(F.count("is_stored") == 0, "added")
        .when(F.count("is_stored") == F.count("*"), "withdrawn")
        .when(F.min(row_values) != F.max(row_values), "changed")
        .otherwise("unchanged")
    )
    changes = (
        union_by_name([incoming_df, existing_df])
        .groupBy("source_file", "id")
        .agg(change_type.alias("effect"))
    )
    # Union the file names so that a file with no records and no stored rows still gets zero counts.
    return (
        union_by_name([changes, file_names])
        .groupBy("source_file")
        .agg(
            *[
                F.count_if(F.col("effect") == name).alias(f"ids_{name}")
                for name in ("added", "changed", "withdrawn", "unchanged")
            ]
        )
    )


def _drop_empty_records(records: DataFrame) -> DataFrame:
    """Drop empty lines, which are archived but do not count as records."""
    return records.filter(F.col("record_text") != "")


def _summarise_files(files: DataFrame, records: DataFrame) -> DataFrame:
    record_counts = _drop_empty_records(records).groupBy("file_name").count()
    summary_df = validate_headers(files).join(record_counts, "file_name", "left")
    return summary_df.withColumn("record_count", F.coalesce("count", F.lit(0)))
