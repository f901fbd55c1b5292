"""Approximate nearest neighbours by inner product, with a collision-counting index per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so identical vectors do not cause
skew. Each task indexes one shard and searches it for one query block; Spark merges the per-shard results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.collision_index import CollisionIndex
from forecourt.llm.tasks import ship_code
from forecourt.operators.ordering import top_n_per_group
from forecourt.sources.scratch import materialize

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    projections: int = 128,
    miss_rate: float = 0.05,
    shard_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. ``score`` is the exact
    inner product in double precision, and ties go to the smaller id. A true neighbour is missed with a
    probability of at most about ``miss_rate``. A query with fewer than ``k`` candidates returns them all, so
    empty input gives empty output. Shards and blocks have about ``shard_size`` rows.

    Rows are skipped if their id is null, or their vector is null, empty or zero or has a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by id,
    keeping the lexicographically greatest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_code(vectors.sparkSession)
    queries, vectors = materialize(_clean_embeddings(queries)), materialize(
        _clean_embeddings(vectors)
    )
    n_blocks, n_shards = (
        max(math.ceil(df.count() / shard_size), 1) for df in (queries, vectors)
    )

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return _RESULT_SCHEMA.empty_table()
        index = CollisionIndex(
            *_as_matrix(shard.sort_by("vec_id")), projections, miss_rate, seed
        )
        query_ids, query_matrix = _as_matrix(query_block.sort_by("vec_id"))
        radius = index.usual_radius(query_matrix, k)
        results = [
            index.search(query, k, query_id if skip_own_id else None, radius)
            for query_id, query in zip(query_ids, query_matrix, strict=True)
        ]
        neighbour_ids, scores, *_ = zip(*results, strict=True)
        repeated_query_ids = np.repeat(query_ids, [len(ids) for ids in neighbour_ids])
        return pa.table(
            [repeated_query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)],
            schema=_RESULT_SCHEMA,
        )

    group_keys = ["dimensions", "shard", "block"]
    query_blocks = queries.withColumn("block", _hash_shard_id(n_blocks)).withColumn(
        "shard", _explode_shard_ids(n_shards)
    )
    shards = vectors.withColumn("shard", _hash_shard_id(n_shards)).withColumn(
        "block", _explode_shard_ids(n_blocks)
    )
    # Each cogroup is small but compute-heavy, so its shuffle partitions must not be coalesced by size.
    n_partitions = min(
        4 * n_shards * n_blocks,
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    query_blocks, shards = (
        df.repartition(n_partitions, *group_keys).groupBy(*group_keys)
        for df in (query_blocks, shards)
    )
    candidates = query_blocks.cogroup(shards).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    ranked = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _clean_embeddings(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        typed.filter(
            F.isnotnull("vec_id")
            & is_finite
            & F.exists("embedding", lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )


def _hash_shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")


def _explode_shard_ids(n_shards: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.reshape(len(table), -1)
