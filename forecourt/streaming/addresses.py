"""Streaming jobs that ingest address files and maintain each customer's current address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.jobs.landing import LANDING_TABLE, land_files
from forecourt.plans.address_files import FILE_PREFIX, FILE_SUFFIX, is_address_file
from forecourt.plans.addresses import build_current_addresses
from forecourt.sources.files import Folder, literal_path
from forecourt.sources.scratch import temporary_scratch
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.sinks import MAX_FILE_AGE, LiveTable, start_stream

CURRENT_ADDRESSES = LiveTable("current_addresses", ("customer_id",))

FILES_PER_BATCH = 1000
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def start_file_ingestion(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Ingest each address file that arrives in the folder exactly once.

    The stream carries only file names. The batch job reads the files, so they can be split across tasks
    and have different column orders. That job is idempotent, so replaying a micro-batch is safe.
    """
    spark = warehouse.spark
    new_files = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
        .option("pathGlobFilter", f"{FILE_PREFIX}*{FILE_SUFFIX}")
        .options(maxFileAge=MAX_FILE_AGE, maxFilesPerTrigger=FILES_PER_BATCH)
        .load(literal_path(str(folder)))
        .select(F.substring_index("path", "/", -1).alias("file_name"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_names = {row.file_name for row in batch_df.collect()}
        # Spark skips empty files, but they must still be reported as incomplete.
        file_sizes = Folder(spark, folder).file_sizes()
        file_names.update(
            name
            for name, size in file_sizes.items()
            if size == 0 and is_address_file(name)
        )
        with temporary_scratch(spark):
            land_files(warehouse, folder, sorted(file_names))

    return start_stream(warehouse, LANDING_TABLE, new_files, process_batch, every)


def follow_current_addresses(
    warehouse: Warehouse, addresses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``CURRENT_ADDRESSES``. A late-arriving address never overwrites a newer one."""
    return CURRENT_ADDRESSES.follow(
        warehouse, build_current_addresses(addresses), every
    )
