"""Near-duplicate similarity settings, and pairwise comparison within one bounded tile of documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from forecourt.llm.set_sketch import REGISTER_TYPE, estimate_jaccard
from forecourt.llm.tasks import lengths_to_offsets, iter_text_blocks
from forecourt.llm.words import WordOffsets, build_byte_classes

# An LSH band is four 16-bit registers, so it can be read as one 64-bit integer.
BAND_REGISTERS = 4
BAND_BYTES = BAND_REGISTERS * REGISTER_TYPE.itemsize

_WHITESPACE_BYTE_CLASSES = build_byte_classes()
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class Resemblance:
    """Texts match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    The number of LSH bands is chosen so that a pair exactly at the threshold shares no band with
    probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-7

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 50 <= self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "needs a word per shingle, 50 to 100 percent, and a miss rate between 0 and 1"
            )

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** BAND_REGISTERS
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    @property
    def registers(self) -> int:
        return self.bands * BAND_REGISTERS

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = WordOffsets.of(texts, _WHITESPACE_BYTE_CLASSES)
        word_hashes = words.hashes()
        ngram_hashes = [word_hashes]
        for shift in range(1, self.shingle_words):
            ngram_hashes.append(
                ngram_hashes[-1][:-1] * _HASH_MULTIPLIER + word_hashes[shift:]
            )
        for start, end in pairwise(words.bounds.tolist()):
            length = max(min(end - start, self.shingle_words), 1)
            shingles = np.sort(ngram_hashes[length - 1][start : end - length + 1])
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def candidates(self, members: Sequence) -> Iterator[tuple[int, bytes]]:
        """Yield the index of each tile member in a candidate pair, and a bitmap of partners to compare it to.

        Probe members (``seeks``) must come first. Pairs are skipped if they are already in the same
        ``group``, if their set sizes rule out a match, if the estimate is over six standard errors below
        the threshold, or if they collide in one of the ``earlier_bands``, whose tiles already cover them.
        """
        sketches = np.frombuffer(
            b"".join(member.sketch for member in members), REGISTER_TYPE
        )
        sketches = sketches.reshape(len(members), self.registers)
        earlier_bands = sketches.view(np.uint64)[:, : members[0].earlier_bands]
        sizes = np.array([member.n_shingles for member in members])
        groups = np.array([member.group for member in members])
        is_target = np.array([member.sought for member in members])
        threshold = self.percent / 100
        min_estimate = (
            threshold
            - _STANDARD_ERRORS * math.sqrt(threshold * (1 - threshold) / self.registers)
            - 1e-9
        )

        is_candidate = np.zeros((len(members), len(members)), bool)
        for probe in (index for index, member in enumerate(members) if member.seeks):
            is_target[probe] = False
            size_mask = 100 * np.minimum(
                sizes, sizes[probe]
            ) >= self.percent * np.maximum(sizes, sizes[probe])
            targets = np.flatnonzero(is_target & size_mask & (groups != groups[probe]))
            if len(
                targets := targets[
                    (earlier_bands[targets] != earlier_bands[probe]).all(axis=1)
                ]
            ):
                estimates = estimate_jaccard(
                    sketches[probe], sizes[probe], sketches[targets], sizes[targets]
                )
                is_candidate[probe, targets] = estimates >= min_estimate
        for index in np.flatnonzero(
            is_candidate.any(axis=0) | is_candidate.any(axis=1)
        ).tolist():
            yield index, np.packbits(is_candidate[index]).tobytes()

    def links(self, members: Sequence) -> set[tuple[int, int]]:
        """Verify members against their ``partners`` by exact Jaccard similarity.

        Returns an edge from each merged group to the smallest group id in its component. Pairs that are
        already connected by earlier matches are skipped.
        """
        texts = pa.record_batch(
            [pa.array([member.text for member in members], pa.large_binary())], ["text"]
        )
        hash_sets = [
            hashes
            for block in iter_text_blocks([texts])
            for hashes in self.shingle_sets(block["text"])
        ]
        sizes = np.array([len(shingles) for shingles in hash_sets])
        shingles, shingle_ids = np.unique(
            np.concatenate(hash_sets), return_inverse=True
        )
        id_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
        in_probe = np.zeros(len(shingles), bool)

        member_indices, groups = np.array(
            [(member.place, member.group) for member in members]
        ).T
        components = groups.copy()
        for probe, member in enumerate(members):
            is_partner = np.unpackbits(np.frombuffer(member.partners, np.uint8)).view(
                bool
            )[member_indices]
            if len(
                targets := np.flatnonzero(
                    is_partner & (components != components[probe])
                )
            ):
                in_probe[id_sets[probe]] = True
                hits = in_probe[
                    np.concatenate([id_sets[target] for target in targets.tolist()])
                ]
                in_probe[id_sets[probe]] = False
                overlap = np.add.reduceat(
                    hits, lengths_to_offsets(sizes[targets])[:-1], dtype=np.int64
                )
                is_match = 100 * overlap >= self.percent * (
                    sizes[probe] + sizes[targets] - overlap
                )
                matched_components = components[[probe, *targets[is_match]]]
                components[np.isin(components, matched_components)] = (
                    matched_components.min()
                )
        return {
            edge
            for edge in zip(groups.tolist(), components.tolist(), strict=True)
            if edge[0] != edge[1]
        }
