"""Test packing plans against known optima, and packed documents against the reference tokenizer."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.packing import assemble_sequences, pack_pieces, split_into_pieces
from forecourt.llm.packing_plan import pack_best_fit_decreasing, plan_sequences
from forecourt.llm.tokens import Vocabulary
from tests.llm.corpora import make_corpus, edge_case_rows, reference_token_ids
from tests.support import to_multiset, read_export


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", end_id=0)


def validate_and_count_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def expected_pieces(vocabulary, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(reference_token_ids(vocabulary, text), "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), zlib.crc32(
                piece_tokens
            )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 20) | st.integers(1, 10**11), max_size=25
    ),
    st.integers(1, 12),
    st.integers(0, 30),
)
def test_plan_assigns_every_piece_exactly_once(length_counts, groups, small_threshold):
    assigned = Counter()
    for pattern, count in plan_sequences(
        length_counts, 60, groups, small_threshold
    ).items():
        assert (
            count > 0
            and 0 < sum(length * num_pieces for length, num_pieces in pattern) <= 60
        )
        assigned.update({length: num_pieces * count for length, num_pieces in pattern})
    assert assigned == length_counts


def test_optimised_plan_beats_best_fit_worst_case():
    length_counts = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert pack_best_fit_decreasing({}, length_counts, 100).total() == 11_000
    assert plan_sequences(length_counts, 100, groups=5, small=10).total() == 9000


def test_padding_overhead_is_negligible_on_realistic_corpus():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.2, 1.2)) % 2048 + 1 for _ in range(100_000)]
    assert (
        plan_sequences(Counter(lengths), 2048, groups=256, small=682).total()
        < 1.001 * sum(lengths) / 2048
    )


def test_query_packs_every_token(spark, sample_dir, vocabulary):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_export(sample_dir, "documents")
    ]
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        expected_pieces(vocabulary, rows, 2048)
    )
    assert (
        validate_and_count_sequences(pieces, 2048)
        <= math.ceil(sum(piece.length for piece in pieces) / 2048) + 1
    )


def test_edge_case_rows_round_trip_through_sequences(spark, vocabulary):
    packed_df = pack_pieces(
        split_into_pieces(make_corpus(spark, edge_case_rows()), vocabulary, 100), 100
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert validate_and_count_sequences(pieces, 100) == len(sequences)
    assert to_multiset(
        (
            *piece[:4],
            zlib.crc32(
                sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
            ),
        )
        for piece in pieces
    ) == to_multiset(expected_pieces(vocabulary, edge_case_rows(), 100))


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, as_if_large):
    pieces_df = make_corpus(
        spark,
        [(n, 7 if n % 2 else n % 50 + 1) for n in range(900)],
        "doc_id long, length int",
    )
    packed_df = pack_pieces(pieces_df, 50)
    assert packed_df.columns == [*pieces_df.columns, "offset"]
    validate_and_count_sequences(packed_df.collect(), 50)
    assert to_multiset(pack_pieces(pieces_df.repartition(7), 50)) == to_multiset(
        packed_df
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(spark.range(1).withColumn("length", F.lit(length).cast("int")), 10)


def test_empty_input_returns_no_rows(spark):
    assert queries.training_layout(make_corpus(spark, [])).isEmpty()
