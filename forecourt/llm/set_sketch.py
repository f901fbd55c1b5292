"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each element is hashed to an exponentially distributed value per register. A register stores only the
logarithm of the minimum value, truncated to a 16-bit integer. The probability that two sets collide in a
register approximates their Jaccard similarity, and the sketch of a union is the element-wise maximum of
the sketches.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from forecourt.llm.words import mix64

BASE = 1.001
RATE = 20.0
REGISTER_TYPE = np.dtype("<u2")

_ELEMENTS_PER_STEP = 2048


@cache
def _hash_multipliers(registers: int) -> np.ndarray:
    return (
        mix64(np.arange(1, registers + 1, dtype=np.uint64)).astype(np.uint32)[:, None]
        | 1
    )


def sketch(elements: np.ndarray, registers: int) -> np.ndarray:
    """Compute the sketch of a set of 64-bit hashes; the empty set gives all zeros."""
    merged = np.zeros(registers, REGISTER_TYPE)
    seeds = elements.astype(np.uint32) | 1
    for start in range(0, len(seeds), _ELEMENTS_PER_STEP):
        min_hashes = (
            _hash_multipliers(registers) * seeds[start : start + _ELEMENTS_PER_STEP]
        ).min(axis=1)
        samples = -np.log1p(min_hashes / -(2.0**32)) / RATE
        levels = (1 - np.log(samples) / np.log(BASE)).clip(
            0, np.iinfo(REGISTER_TYPE).max
        )
        merged = merge_sketches(merged, levels.astype(REGISTER_TYPE))
    return merged


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sketched sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    probe: np.ndarray, probe_size: int, targets: np.ndarray, target_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of the probe sketch to each target, given set sizes.

    With ``u`` and ``v`` as each set's fraction of their summed sizes, a probe register is greater with
    probability ``u - vJ``, smaller with ``v - uJ``, and equal with ``J``, to within 0.0003 at this base.
    The likelihood of the three counts is maximized at the smaller root of a quadratic.
    """
    frac_greater = (probe > targets).mean(axis=1)
    frac_smaller = (probe < targets).mean(axis=1)
    u = probe_size / (probe_size + target_sizes)
    v = 1 - u
    a = u * u * (1 - frac_greater)
    b = v * v * (1 - frac_smaller)
    return (
        a + b - np.sqrt((a - b) ** 2 + 4 * frac_greater * frac_smaller * (u * v) ** 2)
    ) / (2 * u * v)
