"""Helpers for starting streaming queries and upserting their output into keyed tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.schemas import SOURCE_TABLES
from forecourt.sources.warehouse import Warehouse

# A changelog is compacted to one row per key once it has this many batches.
MAX_LOGGED_BATCHES = 16
# By default Spark ignores files modified more than a week before the newest one it has seen.
MAX_FILE_AGE = "36500d"


def read_table_stream(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Stream a raw table from the Parquet files that arrive under a folder."""
    reader = spark.readStream.schema(SOURCE_TABLES[table].struct).option(
        "maxFileAge", MAX_FILE_AGE
    )
    return reader.parquet(str(folder), recursiveFileLookup=True)


def start_stream(
    warehouse: Warehouse,
    name: str,
    updates: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, at a trigger interval such as ``"5 minutes"``.

    Without an interval, the query processes all available data and stops. The checkpoint is stored in
    the target table's folder, so that the two can only be reset together.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/{name}/stream")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table with one row per key, backed by a changelog.

    Each micro-batch appends only its changed rows, and the table is rewritten only on log compaction.
    An optional ``is_deleted`` column marks a row as a tombstone for its key.
    """

    name: str
    key: tuple[str, ...]

    @property
    def log(self) -> str:
        return f"{self.name}_log"

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._latest(warehouse).drop("batch_id", "is_deleted")

    def follow(
        self,
        warehouse: Warehouse,
        updates: DataFrame,
        every: str | None,
        keyless_table: str | None = None,
    ) -> StreamingQuery:
        """Upsert the output of a streaming aggregation that is grouped by the table's key.

        Rows with a null key are appended to ``keyless_table``, if given. A micro-batch that was published
        just before a restart is recomputed to update the state store, but is not published again.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            rows = _add_batch_id(batch_df, batch_id)
            if keyless_table:
                changes, keyless_rows = warehouse.write_split(
                    self.log, rows, F.isnull(self.key[0])
                )
                warehouse.append(keyless_table, keyless_rows, batch_id)
            else:
                changes = warehouse.write(self.log, rows)
            warehouse.append(self.log, changes, batch_id)
            if len(warehouse.version(self.log).content.parts) >= MAX_LOGGED_BATCHES:
                warehouse.replace(self.log, self._latest(warehouse))

        warehouse.create_if_absent(self.log, _add_batch_id(updates, 0).schema)
        return start_stream(warehouse, self.log, updates, process_batch, every)

    def _latest(self, warehouse: Warehouse) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("batch_id"))
        )
        latest = (
            warehouse.read(self.log)
            .withColumn("age", row_num)
            .filter("age = 1")
            .drop("age")
        )
        return (
            latest.filter(~F.col("is_deleted"))
            if "is_deleted" in latest.columns
            else latest
        )


def _add_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
    return batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
