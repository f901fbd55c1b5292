"""Tokenize text with a ``tokenizers`` file, encoding each distinct word only once.

A tokenizer spends most of its time re-encoding repeated words. To avoid this, texts are split at boundaries
where the tokenizer would split anyway, and the token ids of each piece are cached.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forecourt.llm.tasks import (
    Batches,
    to_binary_array,
    flatten_text_bytes,
    iter_text_blocks,
)

# Token ids are passed between operators as binary values of this dtype.
ID_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 2 << 20
_MEMORY_BYTES = 48 << 20
_PIECES_PER_CALL = 2048


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_SPACE = _build_byte_mask(" \n")
_IS_PUNCT_OR_DIGIT = _build_byte_mask(string.punctuation + string.digits)


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer definition and its end-of-document token id."""

    definition: str
    end_id: int
    special_tokens_as_text: bool = False

    @classmethod
    def load(
        cls,
        name: str,
        end_id: int,
        folder: str | None = None,
        *,
        special_tokens_as_text: bool = False,
    ) -> Vocabulary:
        """Load a tokenizer file from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs the file.

        As in ``tokenizers``, a special token that appears literally in the text is encoded as its special
        id unless ``special_tokens_as_text`` is set.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        return cls(definition, end_id, special_tokens_as_text)

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each block of rows with its concatenated token ids and per-document offsets."""
        encoder = _get_cached_encoder(self.definition, self.special_tokens_as_text)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            ids, offsets = encoder.encode(block["text"])
            terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
                ID_TYPE, copy=False
            )
            yield block, terminated_ids, offsets + np.arange(len(offsets))


class Encoder:
    """Tokenizer wrapper with a 48 MB piece cache. Produces the same ids as encoding each text whole."""

    def __init__(self, definition: str, special_tokens_as_text: bool = False):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_tokens_as_text
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [
            re.compile(re.escape(token.content.encode())) for token in added_tokens
        ]
        self._ends_in_letter = self._letter_endings()
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._may_cut = True
        self._may_cut = (
            not any(token.normalized for token in added_tokens)
            and self._agrees_on_probe()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        data, offsets = flatten_text_bytes(texts)
        split_points = self._cuts(data, offsets)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split ``data`` into pieces.

        Splits between texts, after a letter followed by whitespace, punctuation or a digit, and after
        punctuation or a digit followed by whitespace.
        """
        is_split = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            positions = np.flatnonzero((_IS_SPACE | _IS_PUNCT_OR_DIGIT)[data[2:]])
            second_last = data[positions]
            last = data[1:][positions]
            following = data[2:][positions]
            after_letter = self._ends_in_letter[
                second_last.astype(np.uint16) << 8 | last
            ]
            is_split[2:][positions] = after_letter | (
                _IS_PUNCT_OR_DIGIT[last] & _IS_SPACE[following]
            )
            for match in chain.from_iterable(
                token.finditer(data.data) for token in self._added_tokens
            ):
                is_split[match.start() : match.end() + 1] = False
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids for distinct ``pieces``, tokenizing and storing any cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            # Frequent pieces tend to be cached early, so evict the newer half.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        matches = pc.index_in(self._pieces, value_set=pieces)
        cache_idx = np.full(len(pieces), -1)
        cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._pieces) + np.arange(len(misses))
        uncached = pieces.take(misses)
        words = [
            piece.decode(errors="replace")
            for piece in uncached.to_numpy(zero_copy_only=False)
        ]
        encoded = [self._tokenize(batch) for batch in batched(words, _PIECES_PER_CALL)]
        self._pieces = pa.concat_arrays([self._pieces, uncached])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_idx)

    def _tokenize(self, texts: tuple[str, ...]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _letter_endings(self) -> np.ndarray:
        """Build a mask of the byte pairs that end in a letter that stays alphabetic after normalisation."""
        normalizer = self._tokenizer.normalizer
        table = np.zeros((256, 256), bool)
        for letter in filter(str.isalpha, map(chr, range(0x800))):
            if normalizer is None or normalizer.normalize_str(letter).isalpha():
                table[(..., *letter.encode())] = True
        return table.ravel()

    def _agrees_on_probe(self) -> bool:
        """Check that splitting preserves a probe text's ids. Start-of-text markers, for example, break this."""
        suffixes = [*string.punctuation, "", "7", "'s", "..."]
        probe = "".join(
            map(
                "".join,
                product(
                    ["the", "Café"], suffixes, ["", " ", "  ", "\n", "\n\n", " \n "]
                ),
            )
        )
        return (
            self.encode(pa.array([probe]))[0].tolist()
            == self._tokenize((probe,))[0].as_py()
        )


# One encoder per Python worker, so its cache is reused across tasks.
_get_cached_encoder = lru_cache(maxsize=1)(Encoder)
