"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.sources.files import OwnedFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# A Spark thread-local property, inherited by the threads that run a job's steps.
_TEMPORARY_FOLDER = "forecourt.scratch"


def get_application_folder(spark: SparkSession) -> str:
    """A folder under ``spark.checkpoint.dir`` that is named for this application.

    A session without a checkpoint folder uses its warehouse folder, which executors share as well.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/forecourt-scratch"
    )
    return f"{base_dir.rstrip('/')}/forecourt-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's scratch folder."""
    folder = spark.sparkContext.getLocalProperty(
        _TEMPORARY_FOLDER
    ) or get_application_folder(spark)
    return f"{folder}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's intermediate results to a temporary folder that is deleted on exit."""
    sc = spark.sparkContext
    folder = OwnedFolder(spark, get_application_folder(spark), "temporary")
    previous_path = sc.getLocalProperty(_TEMPORARY_FOLDER)
    sc.setLocalProperty(_TEMPORARY_FOLDER, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_TEMPORARY_FOLDER, previous_path)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    Besides truncating the lineage, this gives the planner accurate size statistics, so the result is
    broadcast only if it really is small.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_summary(df: DataFrame) -> DataFrame:
    """Coalesce and materialize a DataFrame that is far too small for the shuffle partition count."""
    return materialize(coalesce_to_cores(df))


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce to one partition per core, with a lower bound in case the cluster is still scaling up."""
    spark = df.sparkSession
    min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions")) // 32
    return df.coalesce(max(spark.sparkContext.defaultParallelism, min_partitions))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
