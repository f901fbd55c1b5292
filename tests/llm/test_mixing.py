"""Tests for source mixing and the prefix sums it uses."""

import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from forecourt.llm.mixing import cyclic_weights, named_weights, plan_mix
from forecourt.llm.prefix_sums import with_exclusive_prefix_sum
from forecourt.llm.queries import plan_training_mix
from tests.llm.corpora import make_corpus, edge_case_rows, generate_text
from tests.support import to_multiset, get_physical_plan, settings

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def size(text):
    return len((text or "").encode().split())


def sources(spark, **doc_counts):
    """Build a corpus with the given number of ten-word documents per source; ``none`` means a null source."""
    names = [
        None if name == "none" else name
        for name, count in doc_counts.items()
        for _ in range(count)
    ]
    return make_corpus(
        spark,
        [(n, generate_text(n, 10), name) for n, name in enumerate(names)],
        DOCUMENT_SCHEMA,
    )


def count_words_by_source(rows, get_word_count):
    totals = Counter()
    for row in rows:
        totals[row.source] += get_word_count(row)
    return totals


def test_prefix_sums_follow_key_order_within_each_group(spark):
    group_col = F.nullif(F.least(F.col("id") % 9, F.lit(2)), F.lit(1))
    df = spark.range(500).select(
        "id", group_col.alias("group"), F.xxhash64("id").alias("key")
    )
    results = sorted(
        with_exclusive_prefix_sum(df, "group", "key", F.col("id"), "before").collect(),
        key=lambda r: r.key,
    )
    for group_key in (0, None, 2):
        group_rows = [row for row in results if row.group == group_key]
        assert [row.before + row.id for row in group_rows] == list(
            accumulate(row.id for row in group_rows)
        )


def test_targets_are_redistributed_and_met_to_nearest_word(spark, as_if_large):
    # In code point order, Z, a, b and null get weights 3, 1, 2 and 3 for a 1,515-word budget. Z hits its cap
    # immediately, and null only after the first redistribution; a and b then split the remaining 815.
    mix = plan_training_mix(sources(spark, a=30, b=36, Z=5, none=30))
    allocations = mix.allocation().collect()
    targets = {row.source: row.target for row in allocations}
    assert targets == pytest.approx({"Z": 100, None: 600, "a": 815 / 3, "b": 1630 / 3})
    assert count_words_by_source(allocations, lambda row: row.taken) == {
        "Z": 100,
        None: 600,
        "a": 272,
        "b": 543,
    }
    assert Counter(row.taken for row in allocations if row.source == "a") == {
        10: 27,
        2: 1,
        0: 2,
    }
    assert Counter(row.taken for row in allocations if row.source == "b") == {
        20: 18,
        13: 1,
        10: 17,
    }

    sampled_word_counts = Counter()
    for row in mix.documents().collect():
        assert generate_text(row.doc_id, 10).startswith(row.text)
        sampled_word_counts[row.doc_id] += size(row.text)
    assert sampled_word_counts == Counter(
        {row.doc_id: row.taken for row in allocations}
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs_df = sources(spark, a=60, b=5)
    weights = named_weights({"a": 1})
    baseline_mix = plan_mix(docs_df, weights, volume=0.5)
    assert count_words_by_source(
        baseline_mix.allocation().collect(), lambda row: row.taken
    ) == {"a": 325, "b": 0}
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert to_multiset(
            plan_mix(docs_df.repartition(3), weights, volume=0.5).allocation()
        ) == to_multiset(baseline_mix.allocation())
    assert to_multiset(
        plan_mix(docs_df, weights, volume=0.5, seed=1).allocation()
    ) != to_multiset(baseline_mix.allocation())
    assert not re.search(
        "Exchange hashpartitioning|Python|Arrow|Pandas",
        get_physical_plan(baseline_mix.documents()),
    )


def test_preserves_schema_for_edge_cases_and_truncates_long_text(spark):
    rows = [
        (doc_id, text, "long" if doc_id == 4 else None)
        for doc_id, text in edge_case_rows()
    ]
    docs_df = make_corpus(
        spark, [*rows, (9, None, "empty")], DOCUMENT_SCHEMA
    ).withColumn("n_chars", F.length("text"))
    mix = plan_mix(docs_df, cyclic_weights([1]), volume=0.5, max_epochs=3)
    null_source_words = sum(size(text) for _, text, source in rows if source is None)
    expected = Counter(
        {
            None: 3 * null_source_words,
            "long": (200_000 + null_source_words + 1) // 2 - 3 * null_source_words,
        }
    )
    assert (
        count_words_by_source(mix.allocation().collect(), lambda row: row.taken)
        == expected
    )

    sampled_df = mix.documents(recount={"n_chars": F.length})
    assert sampled_df.dtypes == docs_df.dtypes
    assert (
        count_words_by_source(sampled_df.collect(), lambda row: size(row.text))
        == expected
    )
    assert sampled_df.where(F.col("n_chars") != F.length("text")).isEmpty()


def test_duplicate_rows_are_truncated_equally(spark):
    mix = plan_mix(
        make_corpus(spark, [(1, generate_text(1, 10), "a")] * 3, DOCUMENT_SCHEMA),
        cyclic_weights([1]),
        volume=0.45,
    )
    assert to_multiset(mix.allocation(), "taken") == to_multiset([(4,)] * 3)


def test_empty_input_returns_empty_result(spark):
    mix = plan_training_mix(make_corpus(spark, [], DOCUMENT_SCHEMA))
    assert mix.allocation().isEmpty()
    assert mix.documents().isEmpty()
