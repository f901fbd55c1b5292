"""Tests for exact deduplication and the Bloom filters it uses."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries, spec_sql
from forecourt.llm.bloom import MAX_WORDS, BloomFilter, sparse_join
from forecourt.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import make_corpus, edge_case_rows, generate_text
from tests.llm.duck import assert_matches_sql
from tests.support import to_multiset, get_physical_plan


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text or "").encode()).hexdigest()
        ].append(doc_id)
    for digest, ids in groups.items():
        canonical_id = min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        )


def test_query_matches_reference_sql(spark, larger_sample_dir):
    result_df = queries.exact_copies(spark, larger_sample_dir)
    assert_matches_sql(result_df, larger_sample_dir, spec_sql.EXACT_DUPLICATES)


@pytest.mark.parametrize("words", [1, MAX_WORDS])
def test_handles_edge_cases_and_hot_key_at_any_filter_size(spark, as_if_large, words):
    variants = [
        "a b",
        "a \t\r\nb",
        "a\x0bb",
        " a b",
        "a b ",
        "a\u00a0b",
        "A b",
        "a\x1cb",
    ]
    rows = [
        *edge_case_rows(),
        (None, "a b"),
        *enumerate(variants, 10),
        *((n, "hot") for n in range(100, 400)),
    ]
    assert to_multiset(
        find_exact_duplicates(make_corpus(spark, rows), max_filter_words=words)
    ) == to_multiset(brute_force_exact_dedup(rows))


def test_dedup_keeps_one_complete_row_per_text(spark):
    docs_df = make_corpus(
        spark, [*edge_case_rows(), (None, "a b"), (11, "a  b"), (12, "a b")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df, "doc_id") == to_multiset(
        (doc_id,) for doc_id in (1, 3, 4, 5, 6, 6, None, -(2**63), 11)
    )
    assert to_multiset(deduped_df) <= to_multiset(docs_df)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(deduped_df))


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_corpus(spark, [])).isEmpty()


def test_bloom_filter_separates_duplicate_candidates_without_shuffle(spark):
    keys_df = make_corpus(
        spark, [(n, generate_text(n % 4900, 8)) for n in range(5000)]
    ).select("text")
    candidates_df, unique_df = BloomFilter.of_repeats(keys_df, "text").split(
        keys_df, "text"
    )
    assert 200 <= candidates_df.count() < 210
    assert max(to_multiset(unique_df).values()) == 1
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)


def test_bloom_filter_respects_max_words(spark):
    assert BloomFilter.of(spark.range(10_000), "id", max_words=50).words.count() <= 50
    duplicates_df = spark.range(10_000).select((F.col("id") % 5000).alias("id"))
    assert BloomFilter.of_repeats(duplicates_df, "id", max_words=50).words.count() <= 50


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(spark, how):
    left_df = spark.range(300).select(F.nullif("id", F.lit(7)).alias("id"))
    right_df = spark.range(0, 400, 7).withColumn("half", F.col("id") / 2)
    assert to_multiset(sparse_join(left_df, right_df, "id", how)) == to_multiset(
        left_df.join(right_df, "id", how)
    )
