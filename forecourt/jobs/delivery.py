"""Read address files from the drop folder and quarantine invalid files and records."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.steps import write_tables_concurrently
from forecourt.plans.address_files import (
    validate_headers,
    is_address_file,
    get_malformed_records,
    parse_records,
)
from forecourt.sources.csv_folder import CsvFiles
from forecourt.sources.files import Folder
from forecourt.sources.scratch import create_small_dataframe, materialize
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_RECORDS = "address_rejected_records"
REJECTED_FILES = "address_refused_files"


class FileRejection(NamedTuple):
    """The reason a file was rejected; ``missing_columns`` is None if its header could not be read."""

    reason: str
    missing_columns: str | None = None

    def __str__(self) -> str:
        return {
            "missing_columns": f"lacks the columns {self.missing_columns}",
            "unclosed_quote": "has a header whose quote is never closed",
            "unreadable_name": "has a name that this file system cannot open",
        }[self.reason]


@dataclass(frozen=True)
class Delivery:
    """The result of reading a batch of address files.

    Attributes:
        files: the names of the files that passed header validation.
        refused: the rejection reason for each rejected file.
        records: the parsed records of the valid files, including malformed records.
    """

    files: list[str]
    refused: dict[str, FileRejection]
    records: DataFrame


def read_delivery(
    spark: SparkSession,
    folder: str,
    file_names: Sequence[str] | None = None,
    *,
    stop_at_incomplete: bool = False,
) -> Delivery:
    """Read the given files (default: all address files) in one scan, regardless of their column order.

    Files are checked in name order. With ``stop_at_incomplete``, any after the first file with missing
    columns are neither loaded nor rejected.
    """
    drop_folder = Folder(spark, folder)
    file_names = sorted(
        set(
            filter(is_address_file, drop_folder.file_sizes())
            if file_names is None
            else file_names
        )
    )
    files = CsvFiles(
        spark, drop_folder.path, list(filter(drop_folder.can_open, file_names))
    )
    headers = validate_headers(
        create_small_dataframe(
            spark,
            list(files.header_lines.items()),
            "file_name string, header_line string",
        )
    )
    headers_by_file = {row.file_name: row for row in headers.collect()}

    valid_files, rejected_files = [], {}
    for name in file_names:
        if (header := headers_by_file.get(name)) is None:
            rejected_files[name] = FileRejection("unreadable_name")
        elif header.missing_columns:
            reason = "unclosed_quote" if header.is_open else "missing_columns"
            rejected_files[name] = FileRejection(reason, header.missing_columns)
            if stop_at_incomplete:
                break
        else:
            valid_files.append(name)
    for name, rejection in rejected_files.items():
        log.warning("%s %s", name, rejection)

    return Delivery(
        valid_files,
        rejected_files,
        materialize(parse_records(files.records(valid_files), headers)),
    )


def set_aside(warehouse: Warehouse, delivery: Delivery) -> None:
    """Record rejected files and malformed records, replacing earlier quarantine entries for the same files."""
    processed_files = [*delivery.files, *delivery.refused]
    rejections = [(name, *rejection) for name, rejection in delivery.refused.items()]
    schema = "source_file string, reason string, missing_columns string"
    rejected_files = create_small_dataframe(warehouse.spark, rejections, schema)
    plans = {
        REJECTED_RECORDS: lambda: get_malformed_records(delivery.records),
        REJECTED_FILES: lambda: rejected_files.coalesce(1),
    }
    for name, write_result in write_tables_concurrently(warehouse, plans).items():
        warehouse.replace_where(name, write_result, "source_file", processed_files)
