"""Deduplicate the landing table. Duplicates from repeated loads inflate service counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.jobs.landing import LANDING_TABLE, write_partitioned_by_file
from forecourt.operators.duplicates import find_duplicate_keys
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import diff_rows
from forecourt.schemas import ADDRESSES_RAW
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Warehouse

REMOVED_ADDRESSES = "customer_addresses_removed"

_KEY = ["id", "source_file"]
_LOAD_ORDER = (
    "ingested_at",
    "created_at",
    "customer_id",
    "address",
    "city",
    "province",
)


def repair_landing_table(warehouse: Warehouse) -> DataFrame:
    """Keep the first loaded row per ``(id, source_file)``. Rows with a null in either column are all kept.

    Only source files with duplicates are rewritten. Removed rows are first saved to an audit table with
    their number of ``copies`` and the ``removed_from`` table version, so an interrupted repair is safe to
    rerun. Returns the full table, with ``removed_rows`` counting the rows this run removed for each key.
    """
    spark = warehouse.spark
    content = warehouse.content(LANDING_TABLE)
    version = warehouse.version(LANDING_TABLE).number
    duplicate_keys_df = find_duplicate_keys(
        content.read(spark).dropna(subset=_KEY), _KEY
    )
    if files := [
        row.source_file
        for row in duplicate_keys_df.select("source_file").distinct().collect()
    ]:
        affected_df = content.read_where(spark, "source_file", files)
        duplicates_df, unmatched_df = (
            lookup_join(affected_df, duplicate_keys_df, _KEY, how)
            for how in ("left_semi", "left_anti")
        )
        deduplicated_df = materialize(_keep_first_loaded(duplicates_df))
        removed_df = diff_rows(deduplicated_df, duplicates_df).select(
            *ADDRESSES_RAW.columns,
            F.col("delta").alias("copies"),
            F.lit(version).alias("removed_from"),
        )
        warehouse.replace_where(
            REMOVED_ADDRESSES, removed_df, "removed_from", [version]
        )
        write_result = write_partitioned_by_file(
            warehouse, unmatched_df.union(deduplicated_df)
        )
        warehouse.replace_where(LANDING_TABLE, write_result, "source_file", files)

    joined_df = lookup_join(warehouse.read(LANDING_TABLE), duplicate_keys_df, _KEY)
    return joined_df.withColumn(
        "removed_rows", F.coalesce(F.col("copies") - 1, F.lit(0))
    ).drop("copies")


def _keep_first_loaded(df: DataFrame) -> DataFrame:
    nulls_last_order = [
        expr for name in _LOAD_ORDER for expr in (F.isnull(name), F.col(name))
    ]
    first_loaded_df = df.groupBy(*_KEY).agg(
        F.min(F.struct(*nulls_last_order)).alias("first")
    )
    return first_loaded_df.select(*_KEY, "first.*").select(ADDRESSES_RAW.columns)
