"""Pack documents into fixed-capacity training sequences, splitting only those that are too long.

Spark builds a histogram of piece lengths, ``packing_plan`` plans sequences from it, and each piece is
assigned a slot by its rank among pieces of the same length. One plan covers the whole corpus, so no
capacity is wasted at partition boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from forecourt.llm.columns import wrap_rows_in_struct, doc_id, text_bytes
from forecourt.llm.packing_plan import SequenceContents, plan_sequences
from forecourt.llm.prefix_sums import with_exclusive_prefix_sum
from forecourt.llm.tasks import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
)
from forecourt.llm.tokens import Vocabulary
from forecourt.sources.scratch import create_small_dataframe, materialize

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, each long, first_offset long"


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each text, append the end token, and split into ``capacity``-token pieces plus a remainder.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` within the document, ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece with only the end token.
    Each row is a separate document, even if its id is duplicated or null. Other columns are ignored.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize_and_split(batches: Batches) -> Iterator[list]:
        for block, token_ids, doc_offsets in broadcast_vocabulary.value.encode(batches):
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_index = np.repeat(np.arange(len(block)), piece_counts)
            piece_index = (
                np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
            )
            piece_offsets = np.append(
                doc_offsets[doc_index] + piece_index * capacity, len(token_ids)
            )
            doc_ids = block["doc_id"].take(doc_index)
            yield [
                doc_ids,
                piece_index,
                piece_index * capacity,
                np.diff(piece_offsets),
                to_binary_array(token_ids, piece_offsets),
            ]

    texts = docs.select(doc_id(), text_bytes())
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    groups: int = 256,
    small_shares: Sequence[float] = (1 / 4, 1 / 3),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, both 0-based and without gaps.

    Rows need a ``length`` from 1 to ``capacity``. All columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten. Duplicate rows each get a slot, and empty input
    gives empty output. Large lengths are binned into at most ``groups`` sizes for optimisation. Each
    fraction of the capacity in ``small_shares`` is tried as the threshold between large and small, and the
    plan with the fewest sequences is used. Assignments do not depend on the input partitioning.
    """
    materialized = materialize(pieces)
    length = F.col("length").cast("long")
    histogram = dict(
        materialized.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plans = (
        plan_sequences(histogram, capacity, groups, int(fraction * capacity))
        for fraction in small_shares
    )
    best_plan = min(plans, key=Counter.total)
    # Safe to broadcast: the size of the plan depends only on the capacity.
    slots = F.broadcast(
        create_small_dataframe(
            pieces.sparkSession, list(_generate_slots(best_plan)), _SLOT_SCHEMA
        )
    )

    atomic_cols = [
        F.col("row")[field.name]
        for field in materialized.schema
        if isinstance(field.dataType, AtomicType)
    ]
    keyed = wrap_rows_in_struct(materialized, length.alias("length")).withColumn(
        "key", F.xxhash64(*atomic_cols)
    )
    slot_index = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("each")
    )
    offset = F.col("first_offset") + slot_index % F.col("each") * F.col("length")
    return (
        with_exclusive_prefix_sum(keyed, "length", "key", F.lit(1).cast("long"), "rank")
        .join(slots, "length")
        .filter((slot_index >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            F.col("row")
            .withField("sequence_id", sequence_id)
            .withField("offset", offset)
            .alias("row")
        )
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return a row per ``sequence_id`` with its binary ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _generate_slots(sequences: Mapping[SequenceContents, int]) -> Iterator[tuple]:
    """Yield the rank range for each sequence layout and piece length, with ``each`` pieces per sequence."""
    next_rank, first_sequence = Counter(), 0
    for contents, count in sorted(sequences.items()):
        offset = 0
        for length, per_sequence in contents:
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * count, first_sequence, per_sequence, offset
            next_rank[length] += per_sequence * count
            offset += per_sequence * length
        first_sequence += count
