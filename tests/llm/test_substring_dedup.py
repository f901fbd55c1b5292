"""Test substring deduplication against a brute-force sliding-window implementation."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.substring_dedup import (
    deduplicate_text_column,
    remove_duplicate_substrings,
)
from forecourt.llm.suffix_array import longest_previous_factors, sort_suffixes
from tests.llm.corpora import make_corpus, edge_case_rows, generate_text
from tests.support import to_multiset, read_export


def brute_force_substring_dedup(rows, length, keep_first):
    """Yield (doc_id, size in bytes, removed spans, retained bytes) for each document, in input order."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[n : n + length])
        for text in texts
        for n in range(len(text) - length + 1)
    )
    seen = set()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[window_hash := hash(text[start : start + length])] > 1:
                if window_hash in seen or not keep_first:
                    removal_mask[start : start + length] = b"\1" * length
                seen.add(window_hash)
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        retained = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(text), spans, retained


def run_substring_dedup(docs, *args, **kwargs):
    rows = remove_duplicate_substrings(docs, *args, **kwargs).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


def repeated_substring_rows():
    """Build rows with passages below, at and above 24 bytes in varied contexts, duplicates and periodic text."""
    rng = random.Random(2)
    passages = [
        generate_text(seed, 40)[:size]
        for seed, size in enumerate([20, 23, 24, 25, 40, 90])
    ]
    texts = [
        "".join(
            rng.choice([rng.choice(passages), generate_text(rng.getrandbits(30), 2)])
            for _ in range(6)
        )
        for _ in range(60)
    ]
    texts += ["".join(rng.choices("ab", weights=[9, 1], k=150)) for _ in range(8)]
    texts += [*texts[:5] * 3, "z" * 24, "y" * 25, "xé" * 40, "q" * 12, "q" * 12, None]
    return list(enumerate(texts))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=8, max_size=60).map(bytes),
    st.integers(1, 8),
    st.integers(1, 8),
)
def test_longest_previous_factors(data, depth, min_length):
    suffixes = [data[n : n + depth] for n in range(len(data) - depth + 1)]
    order, lcp = sort_suffixes(data, np.arange(len(suffixes)), depth)
    assert [suffixes[n] for n in order] == sorted(suffixes)
    longest_matches = [
        max(
            (len(os.path.commonprefix([suffix, earlier])) for earlier in suffixes[:n]),
            default=0,
        )
        for n, suffix in enumerate(suffixes)
    ]
    factors = longest_previous_factors(order, lcp, min_length)
    assert factors.tolist() == [n if n >= min_length else 0 for n in longest_matches]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("passages_per_array", [2, 128])
def test_matches_brute_force_for_any_anchor_split(
    spark, keep_first, passages_per_array
):
    docs = make_corpus(spark, reversed(repeated_substring_rows()))
    actual = run_substring_dedup(
        docs, 24, keep_first=keep_first, passages_per_array=passages_per_array
    )
    assert actual == to_multiset(
        brute_force_substring_dedup(repeated_substring_rows(), 24, keep_first)
    )


def test_handles_edge_case_rows(spark, as_if_large):
    cross_block_text = generate_text(4, 200_000)[2**20 - 250 : 2**20 + 450]
    rows = [
        *edge_case_rows(),
        (20, cross_block_text),
        (None, generate_text(7, 90)[:400]),
        (21, "a" * 5000),
    ]
    assert run_substring_dedup(
        make_corpus(spark, rows), keep_first=False
    ) == to_multiset(brute_force_substring_dedup(rows, 400, keep_first=False))


def test_identical_rows_both_count_as_first_occurrence(spark):
    actual = run_substring_dedup(
        make_corpus(spark, [(1, "abc"), (1, "abc"), (2, "cd")]), 1
    )
    assert actual == to_multiset(
        [(1, 3, (), b"abc"), (1, 3, (), b"abc"), (2, 2, ((0, 1),), b"d")]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).isEmpty()


def test_query_removes_every_occurrence(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_export(sample_dir, "documents")
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_substring_dedup(
            rows, 400, keep_first=False
        )
    )


def test_text_dedup_preserves_utf8_boundaries_and_schema(spark):
    passage = generate_text(1, 30, "east")
    other = generate_text(2, 30)
    # The characters around the passage differ between texts but share trailing or leading UTF-8 bytes.
    texts = [
        f"é{passage}🏠 {other}",
        f"ĩ{passage}🏡, {other}.",
        passage,
        "short",
        "",
        None,
    ]
    docs = make_corpus(spark, enumerate(texts))
    deduped_df = deduplicate_text_column(docs, 24)
    assert deduped_df.dtypes == docs.dtypes
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(
        enumerate([texts[0], "ĩ🏡,.", "", "short", "", None])
    )
    assert deduplicate_text_column(make_corpus(spark, [])).isEmpty()
