"""Sparse TF-IDF vectors of hashed character n-grams, and spherical k-means clustering."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

DIMENSIONS = 1 << 15
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_SHIFT = 33 - DIMENSIONS.bit_length()
_CHUNK = 1 << 20
_MAX_ITERATIONS = 20


class Vector(NamedTuple):
    """A sparse unit vector, or the zero vector for a text without letters."""

    features: np.ndarray
    weights: np.ndarray

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Return the dot product with a dense vector, or with each column of a matrix."""
        return self.weights @ dense.take(self.features, axis=0)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return codes * np.char.isalpha(codes.view("U1"))


def to_code_points(text: str) -> np.ndarray:
    """Return the lowercased words as code points, each word between zeros; empty if there are no letters."""
    codes = _build_letter_table().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    )
    keep_mask = np.ones(len(codes), bool)
    np.logical_or(codes[1:], codes[:-1], out=keep_mask[1:])
    code_points = codes.compress(keep_mask)
    return code_points if len(code_points) > 1 else code_points[:0]


def count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature indices and counts of the n-grams of one to three code points."""
    counts = np.zeros(DIMENSIONS, np.int64)
    for start in range(0, len(code_points), _CHUNK):
        codes = code_points[start : start + _CHUNK + _MAX_NGRAM_LENGTH - 1]
        hashes = [codes * _HASH_MULTIPLIER + _HASH_MULTIPLIER]
        for shift in range(1, _MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] + codes[shift:]) * _HASH_MULTIPLIER)
        features = (
            np.concatenate([ngram_hashes[:_CHUNK] for ngram_hashes in hashes])
            >> _HASH_SHIFT
        )
        counts += np.bincount(features, minlength=DIMENSIONS)
    nonzero_features = np.flatnonzero(counts > 0)
    return nonzero_features, counts.take(nonzero_features)


def vectorize(code_points: np.ndarray, idf: np.ndarray) -> Vector:
    features, counts = count_ngrams(code_points)
    weights = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return Vector(features.astype(np.uint16), l2_normalize(weights))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale a vector, or each column of a matrix, to unit length; zero vectors are unchanged."""
    return vectors / np.maximum(
        np.sqrt(np.square(vectors).sum(axis=0)), np.float32(1e-3)
    )


def cluster(
    vectors: Sequence[Vector], n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the cluster assignments and vector sums (one column per cluster)."""
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_MAX_ITERATIONS):
        centroids = l2_normalize(_sum_by_cluster(vectors, assignments, n_clusters))
        nearest = np.array([vector.dot(centroids).argmax() for vector in vectors])
        if np.array_equal(nearest, assignments):
            break
        assignments = nearest
    return assignments, _sum_by_cluster(vectors, assignments, n_clusters)


def _sum_by_cluster(
    vectors: Sequence[Vector], assignments: np.ndarray, n_clusters: int
) -> np.ndarray:
    sums = np.zeros((DIMENSIONS, n_clusters), np.float32)
    for vector, cluster_id in zip(vectors, assignments, strict=True):
        sums[vector.features, cluster_id] += vector.weights
    return sums
