"""Size checks and hot-key detection for skew handling. They affect data distribution, never results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, StringType

from forecourt.sources.scratch import materialize

# Hot keys are salted into 4, 16, 64, ... buckets, so a plan needs only a few lists of keys.
_SLICE_STEP = 4
# Items tracked per frequent-items sketch (about 200 kB each).
_SKETCH_ITEMS = 12_000
# Minimum share of rows for a hot key. This limits each task to at most eight sketches.
_MIN_HOT_SHARE = 1 / 6000

# Cached because several joins in a plan often check the same key of the same DataFrame.
_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], HotKeys]] = (
    WeakKeyDictionary()
)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def with_accurate_size(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to get accurate size statistics, unless it is already broadcastable.

    The planner estimates an aggregate to be as large as its input. When the result is expected to be
    small, materializing it first enables a broadcast join and avoids shuffling the other side.
    """
    return df if fits_broadcast(df) else materialize(df)


def find_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Find the values whose estimated share of the rows is at least ``min_share``.

    Runs in a single pass and shuffles only sketches. The count error is less than a quarter of
    ``min_share`` of the rows. Returns ``value``, ``estimated_rows`` and ``share``.
    """
    spark = df.sparkSession
    # Use one task per slot, not per input split, to limit the number of sketches. A lower min_share
    # spreads values over more sketches instead of enlarging them, so merging runs in parallel.
    num_tasks = max(
        spark.sparkContext.defaultParallelism, _get_shuffle_partitions(spark)
    )
    num_sketches = math.ceil(16 / min_share / _SKETCH_ITEMS)
    top_k = F.call_function(
        "approx_top_k", F.col("value"), F.lit(_SKETCH_ITEMS // 8), F.lit(_SKETCH_ITEMS)
    )
    return (
        df.select(value.alias("value"))
        .coalesce(num_tasks)
        .groupBy(F.pmod(F.xxhash64("value"), F.lit(num_sketches)))
        .agg(top_k.alias("top"), F.count("*").alias("rows"))
        .agg(
            F.flatten(F.collect_list("top")).alias("top"),
            F.sum("rows").alias("all_rows"),
        )
        .select(F.inline("top").alias("value", "estimated_rows"), "all_rows")
        .withColumn("share", F.col("estimated_rows") / F.col("all_rows"))
        .filter(F.col("share") >= min_share)
        .drop("all_rows")
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(df: DataFrame, key_columns: Sequence[str], min_share: float) -> Column:
    """Hash the join key consistently on both sides of a join; null if the key cannot be hot.

    Strings that are equal under a collation hash differently, so a collated string is replaced by the
    position of its first match, under that collation, among the column's frequent values.
    """
    key_exprs, can_be_hot = [], F.lit(True)
    for name in key_columns:
        data_type = df.schema[name].dataType
        key_expr = F.col(name).try_cast(data_type)
        if isinstance(data_type, StringType) and data_type != StringType():
            frequent_rows = (
                find_frequent_values(df, F.collate(name, "UTF8_BINARY"), min_share)
                .dropna()
                .collect()
            )
            key_expr = F.array_position(
                F.lit([row.value for row in frequent_rows]).cast(ArrayType(data_type)),
                key_expr,
            )
            can_be_hot &= ~key_expr.eqNullSafe(0)
        key_exprs.append(key_expr)
    return F.when(can_be_hot, F.xxhash64(*key_exprs))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that would overload a shuffle partition, grouped by salt bucket count."""

    key_hash: Column
    by_slices: dict[int, list[int]]

    @classmethod
    def find(cls, df: DataFrame, key_columns: Sequence[str]) -> HotKeys:
        """Find keys with over half the rows of an average partition (at most two keys per partition)."""
        cache = _hot_keys_cache.setdefault(df, {})
        if tuple(key_columns) not in cache:
            cache[tuple(key_columns)] = cls._search(df, key_columns)
        return cache[tuple(key_columns)]

    @classmethod
    def _search(cls, df: DataFrame, key_columns: Sequence[str]) -> HotKeys:
        min_share = min(
            max(0.5 / _get_shuffle_partitions(df.sparkSession), _MIN_HOT_SHARE), 0.1
        )
        if fits_broadcast(df):
            return cls(F.lit(0), {})
        key_hash = _key_hash(df, key_columns, min_share)
        by_slices = defaultdict(list)
        for hot_key in find_frequent_values(df, key_hash, min_share).dropna().collect():
            num_buckets = _SLICE_STEP
            while hot_key.share / num_buckets > min_share / 2:
                num_buckets *= _SLICE_STEP
            by_slices[num_buckets].append(hot_key.value)
        return cls(key_hash, dict(by_slices))

    def __bool__(self) -> bool:
        return bool(self.by_slices)

    def slices(self) -> Column:
        """Return the number of salt buckets for each row's key; 1 unless the key is hot."""
        num_buckets = F.lit(1)
        for count, hashes in self.by_slices.items():
            num_buckets = F.when(self.key_hash.isin(hashes), count).otherwise(
                num_buckets
            )
        return num_buckets

    def is_hot(self) -> Column:
        return self.slices() > 1

    def own_slice(self, df: DataFrame) -> Column:
        """Return the salt for each row.

        The salt is derived from the row's values and, to spread identical rows, its input partition ID.
        A random salt would send a row to a different partition when a failed task is retried.
        """
        if not self:
            return F.lit(0)
        atomic_columns = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        return F.pmod(
            F.hash(*atomic_columns).cast("long") + F.spark_partition_id(), self.slices()
        ).cast("int")

    def every_slice(self) -> Column:
        """Return a salt column that replicates each row once per salt bucket of its key."""
        return F.explode(F.sequence(F.lit(0), self.slices() - 1)) if self else F.lit(0)
