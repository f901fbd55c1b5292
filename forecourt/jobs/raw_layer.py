"""Set up the raw layer."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import sum_or_zero
from forecourt.jobs.checked import (
    ValidatedRows,
    rejected_table_name,
    replace_validated,
    write_validated,
)
from forecourt.jobs.steps import run_concurrently
from forecourt.operators.constraints import require_primary_key
from forecourt.operators.rows import union_by_name
from forecourt.schemas import CUSTOMERS_RAW, RAW_LAYER, SALES_RAW, TICKETS_RAW, Table
from forecourt.sources.warehouse import Warehouse, WriteResult

# Raw tables exported from the dealer's source systems. Addresses are loaded only by the landing job.
EXPORTED_TABLES = (CUSTOMERS_RAW.name, SALES_RAW.name, TICKETS_RAW.name)


def set_up_raw_layer(
    warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Recreate the four raw tables with their declared schemas. Tables without a source start empty.

    A null or duplicate customer id fails the job before any table is replaced. Rows that exceed a string
    length limit go to ``<table>_refused``. Returns per-table counts of stored rows, rejected rows and nulls.
    """

    def write_table(table: Table) -> ValidatedRows:
        empty_df = WriteResult(table.struct).read(warehouse.spark)
        df = sources.get(table.name, empty_df).select(table.columns).to(table.struct)
        require_primary_key(df, table)
        if table.cluster_by:
            df = df.repartitionByRange(*table.cluster_by).sortWithinPartitions(
                *table.cluster_by
            )
        return write_validated(warehouse, table, df)

    write_results = run_concurrently(
        warehouse.spark, {t.name: partial(write_table, t) for t in RAW_LAYER}
    )
    for table in RAW_LAYER:
        replace_validated(warehouse, table, write_results[table.name])
    return union_by_name(_load_metrics(warehouse, table) for table in RAW_LAYER)


def _load_metrics(warehouse: Warehouse, table: Table) -> DataFrame:
    null_count = sum(F.isnull(column).cast("long") for column in table.columns)
    stored_df = warehouse.read(table.name).select(null_count.alias("nulls"))
    rejected_df = warehouse.read(rejected_table_name(table)).select("broken_rules")
    return union_by_name([stored_df, rejected_df]).select(
        F.lit(table.name).alias("table_name"),
        F.count("nulls").alias("row_count"),
        F.count("broken_rules").alias("refused_rows"),
        sum_or_zero("nulls").alias("null_cells"),
    )
