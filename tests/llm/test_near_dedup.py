"""Test near-duplicate detection against brute force, and SetSketch against its theoretical properties."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import near_dedup, queries, set_sketch, spec_sql
from forecourt.llm.near_dedup import drop_near_duplicates, find_near_copies
from forecourt.llm.resemblance import Resemblance
from tests.llm.corpora import (
    make_corpus,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.llm.duck import assert_matches_sql
from tests.support import to_multiset


def shingles(text, length=5):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[n : n + length]) for n in range(max(len(words) - length + 1, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations(sets, 2):
        if sets[left] and 100 * len(sets[left] & sets[right]) >= 80 * len(
            sets[left] | sets[right]
        ):
            low, high = sorted((component[left], component[right]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(sets[doc_id]), label, label == doc_id)
        for doc_id, label in component.items()
    ]


def near_duplicate_rows():
    """Build rows with a near-threshold cluster, exact duplicates, boilerplate, a chain and boundary pairs."""
    texts = [
        replace_random_words(generate_text(1, 120), seed, 1 + seed % 3)
        for seed in range(70)
    ]
    texts += [generate_text(2, 40).upper(), *[generate_text(2, 40)] * 40]
    texts += [
        f"{generate_text(3, 80)} {generate_text(seed, 11)}" for seed in range(100, 140)
    ]
    texts += [
        " ".join(generate_text(4, 300).split()[start : start + 100])
        for start in range(0, 200, 10)
    ]
    texts += [
        generate_text(5, 104),
        generate_text(5, 84),
        generate_text(6, 104),
        generate_text(6, 83),
    ]
    texts += ["a b", "A\tb", "b a", "É", "é", "", " "]
    return [(n * 7919 % 1009 - 500, text) for n, text in enumerate(texts)]


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=np.uint64)


def test_query_matches_sql(spark, larger_sample_dir):
    result_df = queries.near_copies(spark, larger_sample_dir)
    assert_matches_sql(result_df, larger_sample_dir, spec_sql.SHINGLE_COMPONENTS)


@pytest.mark.parametrize(
    ("block_shingles", "trials"), [(1 << 20, 3), (9000, 3), (9000, 0)]
)
def test_matches_brute_force_for_any_bucket_split(
    spark, monkeypatch, block_shingles, trials
):
    monkeypatch.setattr(near_dedup, "_TRIAL_BUCKETS", trials)
    result_df = find_near_copies(
        make_corpus(spark, near_duplicate_rows()), block_shingles=block_shingles
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_near_dedup(near_duplicate_rows())
    )


def test_oversized_buckets_need_no_extra_corpus_scan(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_TRIAL_BUCKETS", 0)
    rows = near_duplicate_rows()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_corpus(spark, rows).select("doc_id", "text")
    result_df = find_near_copies(
        docs.mapInArrow(count_rows, docs.schema), block_shingles=9000
    )
    assert to_multiset(result_df) == to_multiset(brute_force_near_dedup(rows))
    assert rows_read.value == 2 * len(rows)


def test_docs_sharing_only_boilerplate_are_not_compared_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_tiles_across_blocks", pytest.fail)
    rows = [
        (seed, f"{generate_text(3, 200)} {generate_text(seed, 35)}")
        for seed in range(100, 160)
    ]
    assert to_multiset(
        find_near_copies(make_corpus(spark, rows), block_shingles=9000)
    ) == to_multiset(brute_force_near_dedup(rows))


def test_handles_edge_case_rows(spark, as_if_large):
    rows = [
        *edge_case_rows(),
        (20, replace_random_words(generate_text(4, 200_000), 1, 50)),
        (21, generate_text(7, 90)),
        (22, generate_text(8, 90)),
    ]
    docs = make_corpus(spark, rows)
    duplicate_of = {20: 4, 21: 6}
    assert to_multiset(find_near_copies(docs)) == to_multiset(
        (
            doc_id,
            len(shingles(text)),
            duplicate_of.get(doc_id, doc_id),
            doc_id not in duplicate_of,
        )
        for doc_id, text in rows
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(docs) - to_multiset(
        docs.filter("doc_id IN (20, 21)")
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_copies(make_corpus(spark, [])).isEmpty()


def test_shingles_distinguish_long_words_and_word_order():
    x, y = "x" * 8, "y" * 8
    words = [x, x + "x", x + x, x + y, y + x, 5 * x + "a", 5 * x + "b", "x\0", "x"]
    texts = [" ".join(words), "", "a b a b a", "b a"]
    sets = list(Resemblance(shingle_words=2).shingle_sets(pa.array(texts)))
    assert list(map(len, sets)) == [8, 0, 2, 1] and sets[3][0] in sets[2]
    assert len(next(Resemblance(shingle_words=1).shingle_sets(pa.array(texts)))) == len(
        words
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = random_hashes(1, 9000)
    sketches = set_sketch.sketch(elements[:6000], 64), set_sketch.sketch(
        elements[4000:], 64
    )
    assert np.array_equal(
        set_sketch.merge_sketches(*sketches), set_sketch.sketch(elements, 64)
    )


def test_register_and_band_collision_rates_are_consistent_with_independence():
    unions = (random_hashes(seed, 100) for seed in range(1500))
    pairs = [
        (set_sketch.sketch(union[:90], 124), set_sketch.sketch(union[10:], 124))
        for union in unions
    ]
    collisions = np.array([left == right for left, right in pairs])
    assert collisions.mean() == pytest.approx(0.8, abs=0.005)
    assert collisions.mean(axis=1).std() == pytest.approx(
        (0.8 * 0.2 / 124) ** 0.5, rel=0.1
    )
    assert collisions.reshape(-1, 4).all(axis=1).mean() == pytest.approx(
        0.8**4, abs=0.01
    )


@pytest.mark.parametrize(
    ("only_one", "common", "only_other"),
    [(100, 800, 100), (10, 500, 300), (400, 90, 700)],
)
def test_jaccard_estimate_maximises_exact_likelihood(only_one, common, only_other):
    elements = random_hashes(2, only_one + common + only_other)
    sets = elements[: only_one + common], elements[only_one:]
    left, right = (set_sketch.sketch(subset, 1024) for subset in sets)
    estimate = set_sketch.estimate_jaccard(
        left, len(sets[0]), right[None], np.array([len(sets[1])])
    )[0]

    base, (u, v) = set_sketch.BASE, (
        len(subset) / sum(map(len, sets)) for subset in sets
    )
    grid = np.linspace(0, min(u / v, v / u), 5000)[1:-1]
    p_greater, p_less = -np.log1p(
        np.array([u - v * grid, v - u * grid]) * (1 / base - 1)
    ) / np.log(base)
    counts = [(left > right).sum(), (left < right).sum(), (left == right).sum()]
    log_likelihood = counts @ np.log([p_greater, p_less, 1 - p_greater - p_less])
    assert estimate == pytest.approx(grid[log_likelihood.argmax()], abs=0.001)
    assert estimate == pytest.approx(common / len(elements), abs=0.04)
