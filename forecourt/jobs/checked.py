"""Load tables with constraint validation, routing invalid rows to a quarantine table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.constraints import broken_rules
from forecourt.schemas import Table
from forecourt.sources.warehouse import Warehouse, WriteResult


class ValidatedRows(NamedTuple):
    sound: WriteResult
    refused: WriteResult


def rejected_table_name(table: Table) -> str:
    return f"{table.name}_refused"


def write_validated(warehouse: Warehouse, table: Table, df: DataFrame) -> ValidatedRows:
    """Validate and write rows in one pass without publishing. Rejected rows list their ``broken_rules``."""
    with_violations = df.withColumn("broken_rules", broken_rules(table))
    valid, rejected = warehouse.write_split(
        table.name, with_violations, F.col("broken_rules") != ""
    )
    return ValidatedRows(valid.drop("broken_rules"), rejected)


def replace_validated(warehouse: Warehouse, table: Table, rows: ValidatedRows) -> None:
    """Publish valid rows to the target table and rejected rows to its quarantine table."""
    warehouse.replace(rejected_table_name(table), rows.refused)
    warehouse.replace(table.name, rows.sound)
