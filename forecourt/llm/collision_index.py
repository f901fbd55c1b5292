"""Query-aware collision counting (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015).

Vectors are sorted along many random projections. A vector collides with the query when it falls inside a
window centred on the query's projection. Vectors within the search radius collide often, so only candidates
that meet a collision threshold are scored exactly. If the nearest neighbours are not found within the
radius, the windows are widened, reusing the same arrays for every radius (virtual rehashing).

Vectors are augmented with an extra coordinate to equalise their norms, which reduces maximum inner product
search to nearest neighbour search (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

import math
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Windows are aligned to pages of a sorted array, so a vector's position in each array fits in one byte.
_PAGES = 256
# Window half-width in radii; roughly maximises the collision probability gap between near and far vectors.
_HALF_WIDTH = 1.4
# The radius doubles up to 1, then grows more slowly because small increases add many candidates.
_GROWTH, _LATE_GROWTH = 2.0, 1.15
_INITIAL_RADIUS = 0.25
_DIAMETER = 2.0
_TRIAL_QUERIES = 8


class SearchResult(NamedTuple):
    """Top matches by descending score, the number of candidates verified, and the k-th match's distance."""

    ids: np.ndarray
    scores: np.ndarray
    verified: int
    reach: float


class CollisionIndex:
    """An LSH index over the rows of a matrix, all of which must be non-zero.

    ``miss_rate`` is an approximate upper bound on the probability of missing each true neighbour.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projections: int,
        miss_rate: float,
        seed: int,
    ):
        self._ids, self._vectors = ids, vectors
        self._threshold = collision_threshold(projections, miss_rate)
        self._directions = _directions(projections, vectors.shape[1] + 1, seed)
        self._scale = _l2_norms(vectors).max()
        scaled = vectors / self._scale
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        projected = self._directions @ np.column_stack([scaled, extra_coord]).T

        order = projected.argsort(axis=1)
        page_size = math.ceil(len(ids) / _PAGES)
        self._page_starts = np.take_along_axis(
            projected, order[:, page_size::page_size], axis=1
        )
        self._pages = np.empty(projected.shape, np.uint8)
        np.put_along_axis(self._pages, order, np.arange(len(ids)) // page_size, axis=1)
        self._shifted = np.empty_like(self._pages)
        self._inside = np.empty(projected.shape, bool)

    def usual_radius(self, queries: np.ndarray, k: int) -> float:
        """Estimate an initial radius from sample queries to skip search iterations that find no matches."""
        kth_distances = [
            self.search(query, k).reach for query in queries[:_TRIAL_QUERIES]
        ]
        return max(float(np.median(kth_distances)), _INITIAL_RADIUS)

    def search(
        self,
        query: np.ndarray,
        k: int,
        excluded_id: int | None = None,
        radius: float = _INITIAL_RADIUS,
    ) -> SearchResult:
        """Return the approximate top ``k`` matches by inner product, expanding the search from ``radius``."""
        query_norm = _l2_norms(query)
        centres = (self._directions[:, :-1] @ (query / query_norm))[:, None]
        unverified = self._ids != excluded_id
        indices, scores = np.empty(0, int), np.empty(0)
        while True:
            is_candidate = (
                radius >= _DIAMETER
                or self._collisions(centres, radius) >= self._threshold
            )
            new_indices = np.flatnonzero(unverified & is_candidate)
            unverified[new_indices] = False
            indices = np.append(indices, new_indices)
            scores = np.append(
                scores,
                np.einsum("ij,j->i", self._vectors.take(new_indices, axis=0), query),
            )
            kth_score = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
            kth_distance = math.sqrt(
                max(2 - 2 * kth_score / self._scale / query_norm, 0)
            )
            if kth_distance <= radius or radius >= _DIAMETER:
                top_with_ties = np.flatnonzero(scores >= kth_score)
                top_k = top_with_ties[
                    np.lexsort(
                        (self._ids[indices[top_with_ties]], -scores[top_with_ties])
                    )[:k]
                ]
                return SearchResult(
                    self._ids[indices[top_k]], scores[top_k], len(indices), kth_distance
                )
            radius = min(
                radius * (_GROWTH if radius < 1 else _LATE_GROWTH), kth_distance
            )

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count the projections in which each vector falls inside the query window."""
        first_page = self._page_of(centres - _HALF_WIDTH * radius)
        last_page = self._page_of(centres + _HALF_WIDTH * radius)
        # Pages before first_page wrap around to large uint8 values, so one comparison checks both bounds.
        in_window = np.less_equal(
            np.subtract(self._pages, first_page, self._shifted),
            last_page - first_page,
            self._inside,
        )
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(in_window))
        )

    def _page_of(self, projections: np.ndarray) -> np.ndarray:
        return (self._page_starts < projections).sum(
            axis=1, dtype=np.uint8, keepdims=True
        )


@cache
def collision_threshold(projections: int, miss_rate: float) -> int:
    """Return the highest threshold that misses a vector at the radius with probability <= ``miss_rate``."""
    p = math.erf(_HALF_WIDTH / math.sqrt(2))
    pmf = (
        math.comb(projections, n) * p**n * (1 - p) ** (projections - n)
        for n in range(projections)
    )
    return sum(cumulative_prob <= miss_rate for cumulative_prob in accumulate(pmf))


def _directions(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Sample random directions in orthogonal blocks to reduce the variance of collision counts."""
    rng = np.random.default_rng(seed)
    shape = (dimensions, min(count, dimensions))
    blocks = [
        np.linalg.qr(rng.normal(size=shape)).Q.T
        for _ in range(math.ceil(count / dimensions))
    ]
    return np.concatenate(blocks)[:count] * math.sqrt(dimensions)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=-1)
    return max_abs * np.linalg.norm(vectors / max_abs[..., None], axis=-1)
