"""Vectorised word splitting and hashing that avoids allocating a Python object per word."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.llm.tasks import lengths_to_offsets, flatten_text_bytes

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_classes(*char_sets: str) -> bytes:
    """Build a byte-to-class table: 0 for whitespace, one class per character set, and one for the rest."""
    byte_sets = [chars.encode() for chars in (string.whitespace, *char_sets)]
    class_by_byte = {
        byte: class_id for class_id, members in enumerate(byte_sets) for byte in members
    }
    return bytes(class_by_byte.get(byte, len(byte_sets)) for byte in range(256))


class WordOffsets(NamedTuple):
    """Start and end offsets of each word in ``data``, with ``bounds`` delimiting the words of each text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_classes: bytes) -> WordOffsets:
        """Lowercase ASCII letters and split texts into maximal runs of bytes of the same non-zero class."""
        content, text_offsets = flatten_text_bytes(texts)
        data = content.tobytes().lower()
        class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids.take(boundaries[:-1]) > 0)
        starts = boundaries.take(word_runs)
        return cls(
            data,
            starts,
            boundaries[1:].take(word_runs),
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        source = sliding_uint64(self.data)
        lengths = self.ends - self.starts

        def hash_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            chunks = source[positions] & _PREFIX_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return mix64(mix64(chunks) + remaining_bytes.view(np.uint64))

        hashes = hash_chunks(self.starts, lengths)
        if len(long_words := np.flatnonzero(lengths > 8)):
            chunk_counts = (lengths[long_words] - 1) // 8
            chunk_offsets = lengths_to_offsets(chunk_counts)
            word_idx = np.repeat(long_words, chunk_counts)
            byte_offsets = 8 * (
                1
                + np.arange(len(word_idx))
                - np.repeat(chunk_offsets[:-1], chunk_counts)
            )
            tail_hashes = hash_chunks(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            )
            hashes[long_words] += np.add.reduceat(tail_hashes, chunk_offsets[:-1])
        return hashes


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end of ``data``."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
