"""Ingest address files into the ``customer_addresses_raw`` landing table.

Each run publishes its rows atomically, so a file is never partially ingested. It also records
quarantined data and appends one row per file to the landing log. The table is partitioned by source
file, so ingesting one day does not scan the data of any other day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.errors import IncompleteFileError, MissingFileError
from forecourt.functions.dates import run_timestamp
from forecourt.functions.numbers import sum_or_zero
from forecourt.jobs.delivery import Delivery, FileRejection, read_delivery, set_aside
from forecourt.jobs.steps import run_concurrently
from forecourt.operators.rows import union_by_name
from forecourt.operators.skew import fits_broadcast
from forecourt.plans.address_files import (
    daily_file_name,
    deduplicate_by_id,
    filter_new_records,
    get_valid_records,
)
from forecourt.schemas import ADDRESSES_RAW
from forecourt.sources.files import Folder
from forecourt.sources.scratch import create_small_dataframe
from forecourt.sources.warehouse import Warehouse, WriteResult

LANDING_TABLE = ADDRESSES_RAW.name
LANDING_LOG = "address_landing_log"


@dataclass(frozen=True)
class LandingResult:
    """The result of an ingestion run.

    Attributes:
        added: Rows inserted by this run, read back from storage.
        earlier: Rows still in the table from previous loads of the same files.
        report: Counts of rows read, malformed, inserted and skipped for each complete file.
        refused: Rejection reason for each rejected file.
    """

    added: DataFrame
    earlier: DataFrame
    report: DataFrame
    refused: dict[str, FileRejection]

    def stored_rows(self) -> DataFrame:
        """Return all stored rows for this run's files, with ``is_new`` set to 1 on inserted rows."""
        return self.earlier.withColumn("is_new", F.lit(0)).union(
            self.added.withColumn("is_new", F.lit(1))
        )


def ingest_daily_file(
    warehouse: Warehouse,
    folder: str,
    day: date | None = None,
    now: datetime | None = None,
) -> LandingResult:
    """Ingest new rows from one day's file (default: today). The file must exist and be complete."""
    file_name = daily_file_name(day or date.today())
    if not Folder(warehouse.spark, folder).exists(file_name):
        raise MissingFileError(f"{file_name} is not in {folder}")
    result = land_files(warehouse, folder, [file_name], now)
    if result.refused:
        raise IncompleteFileError(f"{file_name} {result.refused[file_name]}")
    return result


def land_files(
    warehouse: Warehouse,
    folder: str,
    names: Sequence[str] | None = None,
    now: datetime | None = None,
) -> LandingResult:
    """Ingest new rows from the named files (default: all), skipping incomplete files.

    A row is new unless its id is already stored for its source file, so reruns insert no duplicates.
    """
    return _append_new_rows(
        warehouse, read_delivery(warehouse.spark, folder, names), now
    )


def backfill(
    warehouse: Warehouse, folder: str, now: datetime | None = None
) -> LandingResult:
    """Ingest new rows from all files in name order, stopping at the first incomplete file.

    That file is reported in ``refused``. Use ``land_files`` to skip it and continue.
    """
    delivery = read_delivery(warehouse.spark, folder, stop_at_incomplete=True)
    return _append_new_rows(warehouse, delivery, now)


def append_files(
    warehouse: Warehouse, folder: str, now: datetime | None = None
) -> LandingResult:
    """Append all valid records without deduplication, keeping each delivery as history."""
    delivery = read_delivery(warehouse.spark, folder)
    return _ingest_rows(warehouse, delivery, get_valid_records(delivery.records), now)


def reload_files(
    warehouse: Warehouse, folder: str, now: datetime | None = None
) -> LandingResult:
    """Overwrite each complete file's partition, dropping records that are no longer in the file."""
    delivery = read_delivery(warehouse.spark, folder)
    return _ingest_rows(
        warehouse,
        delivery,
        deduplicate_by_id(delivery.records),
        now,
        replace_stored=True,
    )


def reconcile_restart(
    stopped_run: LandingResult, resumed_run: LandingResult
) -> DataFrame:
    """Return per-file counts of the rows inserted by each run and the rows inserted by neither."""
    first_run_df = stopped_run.report.select(
        "source_file", F.col("rows_inserted").alias("inserted_first")
    )
    joined_df = resumed_run.report.join(first_run_df, "source_file", "left").fillna(
        {"inserted_first": 0}
    )
    return joined_df.select(
        "source_file",
        "rows_read",
        "rows_malformed",
        "inserted_first",
        F.col("rows_inserted").alias("inserted_second"),
        (F.col("rows_skipped") - F.col("inserted_first")).alias("rows_skipped"),
    )


def write_partitioned_by_file(warehouse: Warehouse, rows: DataFrame) -> WriteResult:
    """Write landing table rows partitioned by source file, without publishing them."""
    if fits_broadcast(rows):
        # File creation dominates the cost of small writes, so spread it across all cores.
        rows = rows.repartition(
            warehouse.spark.sparkContext.defaultParallelism, "source_file"
        )
    else:
        # Rebalancing keeps a small file's rows in one task while splitting a large file across tasks.
        rows = rows.hint("rebalance", "source_file")
    return warehouse.write_partitioned(LANDING_TABLE, rows, "source_file")


def _append_new_rows(
    warehouse: Warehouse, delivery: Delivery, now: datetime | None
) -> LandingResult:
    warehouse.create_if_absent(LANDING_TABLE, ADDRESSES_RAW.struct)
    existing_df = warehouse.content(LANDING_TABLE).read_where(
        warehouse.spark, "source_file", delivery.files
    )
    return _ingest_rows(
        warehouse,
        delivery,
        filter_new_records(deduplicate_by_id(delivery.records), existing_df),
        now,
    )


def _ingest_rows(
    warehouse: Warehouse,
    delivery: Delivery,
    rows: DataFrame,
    now: datetime | None,
    *,
    replace_stored: bool = False,
) -> LandingResult:
    spark = warehouse.spark
    ingested_at = run_timestamp(now)

    def write_rows_and_report() -> tuple[WriteResult, DataFrame, WriteResult]:
        timestamped_df = rows.withColumn("ingested_at", ingested_at).select(
            ADDRESSES_RAW.columns
        )
        rows_result = write_partitioned_by_file(warehouse, timestamped_df)
        inserted_df = rows_result.read(spark)
        report_df = _count_rows_per_file(delivery, inserted_df).withColumn(
            "ingested_at", ingested_at
        )
        return rows_result, inserted_df, warehouse.write(LANDING_LOG, report_df)

    steps = {
        LANDING_TABLE: write_rows_and_report,
        "set_aside": lambda: set_aside(warehouse, delivery),
    }
    rows_result, inserted_df, report_result = run_concurrently(spark, steps)[
        LANDING_TABLE
    ]
    if replace_stored:
        warehouse.replace_where(
            LANDING_TABLE, rows_result, "source_file", delivery.files
        )
    else:
        warehouse.append(LANDING_TABLE, rows_result)
    warehouse.append(LANDING_LOG, report_result)

    existing_df = (warehouse.content(LANDING_TABLE) - rows_result).read_where(
        spark, "source_file", delivery.files
    )
    return LandingResult(
        inserted_df, existing_df, report_result.read(spark), delivery.refused
    )


def _count_rows_per_file(delivery: Delivery, inserted_df: DataFrame) -> DataFrame:
    file_rows = [(file_name,) for file_name in delivery.files]
    events_df = union_by_name(
        [
            create_small_dataframe(
                inserted_df.sparkSession, file_rows, "source_file string"
            ).coalesce(1),
            delivery.records.select("source_file", "reason", F.lit(1).alias("read")),
            inserted_df.select("source_file", F.lit(1).alias("inserted")),
        ]
    )
    counts_df = events_df.groupBy("source_file").agg(
        sum_or_zero("read").alias("rows_read"),
        F.count("reason").alias("rows_malformed"),
        sum_or_zero("inserted").alias("rows_inserted"),
    )
    rows_skipped = F.col("rows_read") - F.col("rows_malformed") - F.col("rows_inserted")
    return counts_df.withColumn("rows_skipped", rows_skipped)
