"""Test nearest-neighbour search against brute-force inner products."""

import math

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.collision_index import CollisionIndex
from forecourt.llm.neighbours import find_nearest_neighbours
from tests.llm.corpora import make_corpus
from tests.support import to_multiset, read_export

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(rows, vectors, query_ids, k):
    """Validate each query's scores, ranking and result count, then return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    assert {row.query_id for row in rows} == set(query_ids)
    for query_id in query_ids:
        exact_scores = dict(zip(ids.tolist(), matrix @ vectors[query_id], strict=True))
        del exact_scores[query_id]
        neighbours = [row for row in rows if row.query_id == query_id]
        neighbours.sort(key=lambda row: (-row.score, row.vec_id))
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert all(
            row.score == pytest.approx(exact_scores[row.vec_id], rel=1e-12)
            for row in neighbours
        )
        hits += sum(
            row.score >= sorted(exact_scores.values())[-k] - 1e-9 for row in neighbours
        )
    return hits / k / len(query_ids)


def test_query_meets_recall_target(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_export(sample_dir, "embeddings")
    }
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert (
        validate_and_compute_recall(
            result_df.collect(), vectors, [n for n in vectors if n % 20 == 0], 20
        )
        >= 0.95
    )


def test_sharded_search_handles_skewed_norms_and_many_duplicates(spark, as_if_large):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 24)) * rng.lognormal(size=(900, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = make_corpus(spark, vectors.items(), EMBEDDING_SCHEMA)
    neighbours = find_nearest_neighbours(
        df.filter("vec_id % 4 = 0"), df, 5, shard_size=200
    ).collect()
    assert validate_and_compute_recall(neighbours, vectors, range(0, 900, 4), 5) >= 0.95


def test_index_verifies_few_candidates_on_clustered_vectors():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(100, 64)), 50, axis=0) + 0.4 * rng.normal(
        size=(5000, 64)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = CollisionIndex(
        np.arange(5000), matrix, projections=128, miss_rate=0.05, seed=0
    )
    for query in matrix[::250]:
        ids, _, num_verified, _ = index.search(
            query, 10, radius=index.usual_radius(matrix, 10)
        )
        assert len(set(ids) & set(np.argsort(matrix @ query)[-10:])) >= 9
        assert num_verified < 100


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 5]),
        (3, [2, -1]),
        (3, [2, -1]),
        (4, [-3, 0]),
        (5, [0, 1]),
        (5, [1, 1]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [math.nan, 1], [-math.inf, 1]]
    other_dim_rows = [(20, [1, 2, 3]), (21, [1e-200, 0, 0]), (30, [1])]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [9, 9]),
        *other_dim_rows,
    ]
    df = make_corpus(spark, rows, EMBEDDING_SCHEMA)
    result_df = find_nearest_neighbours(
        df.filter("vec_id = 1 OR vec_id >= 10 OR vec_id IS NULL"), df, 20
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (1, 1, 2, 2.0),
            (1, 2, 3, 2.0),
            (1, 3, 5, 1.0),
            (1, 4, 4, -3.0),
            (20, 1, 21, 0.0),
            (21, 1, 20, 0.0),
        ]
    )
    self_match_df = find_nearest_neighbours(
        df.filter("vec_id = 30"), df, 1, skip_own_id=False
    )
    assert to_multiset(self_match_df) == to_multiset([(30, 1, 30, 1.0)])


def test_empty_queries_or_corpus_return_no_rows(spark):
    empty_df = make_corpus(spark, [], EMBEDDING_SCHEMA)
    single_row_df = make_corpus(spark, [(1, [1.0])], EMBEDDING_SCHEMA)
    assert find_nearest_neighbours(empty_df, single_row_df, 3).isEmpty()
    assert find_nearest_neighbours(single_row_df, empty_df, 3).isEmpty()
