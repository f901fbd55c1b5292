"""Exact deduplication by two-pass Bloom filtering, using only DataFrame operations.

The first pass hashes every text and builds a filter of potentially duplicated hashes. The second pass
shuffles and compares only the rows that match the filter; all other rows are guaranteed to be unique.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null text is treated
as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.bloom import MAX_WORDS, BloomFilter
from forecourt.llm.columns import wrap_rows_in_struct, doc_id, text_or_empty
from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import materialize

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"\s{2,}|[\x09-\x0D]"


def text_hash() -> Column:
    """Return the SHA-256 hash of the normalised text as lowercase hex."""
    return F.sha2(
        F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " "), 256
    ).alias("text_sha256")


def find_exact_duplicates(
    docs: DataFrame, *, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    ``keep_id`` is the smallest id with the same text, with nulls ordered last. Identical rows each count
    towards ``group_size`` and share the same ``kept`` value. Other columns are ignored, and empty input gives
    empty output. ``max_filter_words`` caps the broadcast filter size without affecting the result.
    """
    candidates, unique = _split_duplicate_candidates(docs, max_filter_words)
    candidates = materialize(candidates)
    groups = candidates.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    is_kept = F.equal_null("doc_id", "keep_id").alias("kept")
    return (
        lookup_join(candidates, groups, ["text_sha256"], "inner")
        .unionByName(singletons)
        .select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
    )


def drop_exact_duplicates(
    docs: DataFrame, *, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Deduplicate by normalised text, keeping the row with the smallest id and all its columns unchanged.

    Null ids are ordered last. Ties on id are broken by raw text in ascending order.
    """
    candidates, _ = _split_duplicate_candidates(docs, max_filter_words)
    # Prefilter the wide rows by id to avoid rehashing the unique texts.
    id_filter = BloomFilter.of(candidates, "doc_id", max_filter_words)
    candidate_docs, unique = (
        df.select("row.*")
        for df in id_filter.split(wrap_rows_in_struct(docs, doc_id()), "doc_id")
    )
    sort_key = F.struct(F.isnull("row.doc_id"), "row.doc_id", "row.text")
    deduplicated = (
        wrap_rows_in_struct(candidate_docs, text_hash())
        .groupBy("text_sha256")
        .agg(F.min_by("row", sort_key).alias("row"))
    )
    return unique.union(deduplicated.select("row.*"))


def _split_duplicate_candidates(
    docs: DataFrame, max_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split document ids and text hashes into candidate duplicates and rows known to be unique."""
    hashes = materialize(docs.select(doc_id(), text_hash()))
    return BloomFilter.of_repeats(hashes, "text_sha256", max_filter_words).split(
        hashes, "text_sha256"
    )
