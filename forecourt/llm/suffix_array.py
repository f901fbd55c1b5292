"""Suffix arrays and longest previous factor (LPF) arrays for a bounded set of passages.

Based on Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and Applications" (2008): a
suffix's longest earlier match is one of two candidates, the nearest suffix array entry on each side that
has a smaller position.
"""

from __future__ import annotations

import numpy as np


def sort_suffixes(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the suffix array, as indices into ``starts``, and the longest common prefix (LCP) length of each
    entry with its predecessor.
    """
    prefixes = np.ndarray(len(data) - depth + 1, f"V{depth}", data, strides=1)[starts]
    order = prefixes.argsort(kind="stable")
    sorted_prefixes = prefixes.take(order).view(np.uint8).reshape(-1, depth)
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    order: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each position's longest earlier match, or 0 if it is below ``min_length``."""
    left_lcp = _lcp_with_previous_smaller(order, lcp, min_length)
    right_lcp = _lcp_with_previous_smaller(
        order[::-1], np.append(0, lcp[:0:-1]), min_length
    )[::-1]
    factors = np.empty_like(order)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return factors


def _lcp_with_previous_smaller(
    order: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry that has a smaller position.

    Vectorised with pointer jumping. The first entry has an LCP of 0, which guarantees termination.
    """
    pointers = np.arange(-1, len(order) - 1)
    lengths = lcp.copy()
    active = np.flatnonzero(lengths >= min_length)
    while len(active := active[order[pointers[active]] > order[active]]):
        skipped = pointers[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        pointers[active] = pointers[skipped]
        active = active[lengths[active] >= min_length]
    return np.where(lengths >= min_length, lengths, 0)
