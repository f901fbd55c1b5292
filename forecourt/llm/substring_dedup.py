"""Substring deduplication using suffix arrays and longest previous factors.

A global suffix sort would shuffle hundreds of times the corpus size. Because a match must cover a full
*window* of ``min_length`` bytes, the suffix array can be partitioned and each part built independently:

* A window's *anchor* is its minimizer, the substring with the lowest hash. Equal windows have equal anchors.
* Consecutive windows usually share an anchor and form a *passage*. Only passages with the same anchor can
  match, so one suffix array is built per repeated anchor and the remaining text is never shuffled.
* Passages are deduplicated by a 128-bit fingerprint before the suffix array is built.
* A skewed anchor, one with too many distinct passages, is lengthened by splitting its passages into shorter
  runs of windows that share more bytes. In the limit the anchor is the full window, which bounds every array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.bloom import BloomFilter, sparse_join, texts_for
from forecourt.llm.columns import wrap_rows_in_struct, document_key, text_bytes
from forecourt.llm.suffix_array import longest_previous_factors, sort_suffixes
from forecourt.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    lengths_to_offsets,
    map_batches,
    map_groups,
    iter_text_blocks,
)
from forecourt.llm.words import sliding_uint64
from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import materialize, materialize_summary

_PASSAGE_SCHEMA = "start long, windows int, phase int, anchor long, fingerprint binary"
_SPANS_TYPE = "array<struct<first: long, end: long>>"
# Each split divides the maximum number of windows per passage by this factor.
_GROWTH_FACTOR = 8


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 400,
    *,
    keep_first: bool = True,
    passages_per_array: int = 128,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs at an earlier position.

    Positions are ordered by id (nulls first), then by offset. If ``keep_first`` is false, the first
    occurrence is removed too. Matches are computed on the original input. They may overlap or occur within
    one document, but never cross document boundaries.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and
    ``end`` byte offsets) and the remaining bytes in ``kept``. A span may split a UTF-8 character. Null text
    is treated as empty. Rows with the same id and text are duplicates, but neither counts as earlier. Other
    columns are ignored, and empty input gives empty output. ``passages_per_array`` does not affect the result.
    """
    texts = docs.select(document_key(), text_bytes())
    spans = materialize_summary(
        _DuplicateWindowFinder(min_length, keep_first, passages_per_array).spans(texts)
    )

    def strip_spans(batches: Batches) -> Iterator[list]:
        for block in iter_text_blocks(batches):
            originals = block["text"].to_pylist()
            doc_spans = [s or [] for s in block["spans"].to_pylist()]
            yield [
                block["doc"].field("doc_id"),
                list(map(len, originals)),
                doc_spans,
                list(map(_remove_spans, originals, doc_spans)),
            ]

    ddl = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(sparse_join(texts, spans, "doc", "left"), strip_spans, ddl)


def deduplicate_text_column(
    docs: DataFrame,
    min_length: int = 400,
    *,
    keep_first: bool = True,
    passages_per_array: int = 128,
) -> DataFrame:
    """Remove duplicate substrings from ``text``, preserving all rows and columns.

    Uses the same spans as ``remove_duplicate_substrings``, but keeps partially covered characters so the
    result is valid UTF-8. Fully duplicated text becomes empty, and null text stays null.
    """
    finder = _DuplicateWindowFinder(min_length, keep_first, passages_per_array)
    spans = materialize_summary(finder.spans(docs.select(document_key(), text_bytes())))
    text = F.col("row.text").cast("string")
    # Bind the bytes to a lambda variable so they are copied once per row instead of once per span.
    stripped = F.transform(
        F.array(text.cast("binary")),
        lambda data: _text_outside_spans(F.col("spans"), data),
    )
    deduped_text = F.when(F.isnull("spans"), text).otherwise(stripped[0])
    with_spans = sparse_join(
        wrap_rows_in_struct(docs, document_key()), spans, "doc", "left"
    )
    return with_spans.select(
        F.col("row").withField("text", deduped_text).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class _DuplicateWindowFinder:
    """Finds duplicate windows of ``min_length`` bytes.

    A passage row holds the ``doc`` and ``start`` of its first window, the window count (``windows``) and
    the anchor offset (``phase``). ``shift`` is its offset, in windows, within its ``owner``: a document or
    the parent passage it was split from. A mark is a half-open range ``[first, end)`` of windows to remove.
    """

    min_length: int
    keep_first: bool
    passages_per_array: int

    def __post_init__(self):
        if self.min_length < 1 or self.passages_per_array < 1:
            raise ValueError("min_length and passages_per_array must be positive")

    def spans(self, texts: DataFrame) -> DataFrame:
        """Return the ``spans`` to remove per ``doc``, omitting documents that have none."""
        passages = materialize(self._passages(texts))
        repeated_anchors = passages.groupBy("anchor").count().filter("count > 1")
        candidates = BloomFilter.of(repeated_anchors, "anchor").split(
            passages, "anchor"
        )[0]

        def with_bytes(selected: DataFrame) -> DataFrame:
            # Group by document before joining to avoid copying a long text once per passage.
            passages_by_doc = selected.groupBy("doc").agg(
                F.collect_list(F.struct("*")).alias("wanted")
            )
            joined = texts_for(selected, texts).join(passages_by_doc, "doc")
            enriched = F.transform(
                "wanted",
                lambda p: p.withField(
                    "bytes", F.col("text").substr(p.start + 1, self._length(p.windows))
                ),
            )
            return joined.select(F.inline(enriched))

        with_owner = candidates.withColumns(
            {"owner": F.col("doc"), "shift": F.col("start")}
        )
        return self._merge(self._marks(with_owner, with_bytes, self.min_length))

    def _length(self, n_windows: Column) -> Column:
        """Return the number of bytes covered by ``n_windows`` consecutive windows."""
        return n_windows + (self.min_length - 1)

    def _passages(self, texts: DataFrame) -> DataFrame:
        def find_passages(batches: Batches) -> Iterator[list]:
            for block in iter_text_blocks(batches):
                by_doc = [
                    list(_extract_passages(text, self.min_length))
                    for text in block["text"].to_pylist()
                ]
                doc_idx = np.repeat(
                    np.arange(len(block)), [len(passages) for passages in by_doc]
                )
                if len(doc_idx):
                    yield [
                        block["doc"].take(doc_idx),
                        *zip(
                            *(p for passages in by_doc for p in passages), strict=True
                        ),
                    ]

        return map_batches(
            texts,
            find_passages,
            f"doc struct<doc_id: long, version: int>, {_PASSAGE_SCHEMA}",
        )

    def _marks(
        self,
        passages: DataFrame,
        with_bytes: Callable[[DataFrame], DataFrame],
        max_windows: int,
    ) -> DataFrame:
        """Compute the marks per ``owner`` for passages of at most ``max_windows`` windows."""
        shared_cols = [
            name
            for name in ("windows", "phase", "anchor", "bytes")
            if name in passages.columns
        ]
        distinct = materialize_summary(
            passages.groupBy("fingerprint")
            .agg(
                F.min(F.struct("doc", "start", *shared_cols)).alias("first"),
                F.count("*").alias("copies"),
            )
            .select("fingerprint", "copies", "first.*")
        )
        anchor_counts = (
            distinct.groupBy("anchor")
            .agg(F.count("*").alias("variants"))
            .filter("variants > 1")
        )
        candidates = materialize(
            lookup_join(distinct.drop("copies"), anchor_counts, ["anchor"], "inner")
        )
        is_skewed = (F.col("variants") > self.passages_per_array) & F.lit(
            max_windows > 1
        )

        unskewed = with_bytes(candidates.filter(~is_skewed))
        ddl = "owner binary, first long, end long"
        marks = map_groups(unskewed, "anchor", ["doc", "start"], self._match, ddl)
        if not (skewed := candidates.filter(is_skewed)).isEmpty():
            next_max_windows = max(max_windows // _GROWTH_FACTOR, 1)
            subpassages = self._cut(materialize(with_bytes(skewed)), next_max_windows)
            marks = marks.unionByName(
                self._marks(subpassages, lambda df: df, next_max_windows)
            )
        return self._pass_on(passages, distinct, marks)

    def _match(self, rows: Iterator) -> Iterator[tuple]:
        """Yield the marks for one anchor's distinct passages, which must be in corpus order."""
        passages = list(rows)
        offsets = lengths_to_offsets([passage.windows for passage in passages])
        passage_idx = np.repeat(np.arange(len(passages)), np.diff(offsets))
        starts = np.arange(len(passage_idx)) + passage_idx * (self.min_length - 1)
        order, lcp = sort_suffixes(
            b"".join(p.bytes for p in passages), starts, self.min_length
        )

        factors = longest_previous_factors(order, lcp, self.min_length)
        if not self.keep_first:
            # Reverse the positions so the same search finds the longest later match.
            factors += longest_previous_factors(
                len(order) - 1 - order, lcp, self.min_length
            )[::-1]
        run_labels = np.where(factors > 0, passage_idx, -1)
        for first, end in pairwise([*_run_starts(run_labels), len(run_labels)]):
            if factors[first]:
                base = int(offsets[passage_idx[first]])
                yield passages[passage_idx[first]].fingerprint, first - base, end - base

    def _cut(self, passages: DataFrame, max_windows: int) -> DataFrame:
        """Split passages on an anchor-aligned grid, re-anchoring each part on the bytes its windows share."""
        last_window = F.col("windows") - 1
        grid = F.sequence(
            F.col("phase") % max_windows,
            last_window + (max_windows - 1),
            F.lit(max_windows),
        )
        shift = F.greatest(F.col("line") - (max_windows - 1), F.lit(0))
        n_windows = F.least("line", last_window) - shift + 1
        content = F.col("bytes").substr(shift + 1, self._length(n_windows))
        shared_bytes = F.col("bytes").substr(
            F.col("line") + 1, F.lit(self.min_length - max_windows + 1)
        )
        return passages.withColumn("line", F.explode(grid)).select(
            F.col("fingerprint").alias("owner"),
            shift.alias("shift"),
            "doc",
            (F.col("start") + shift).alias("start"),
            n_windows.alias("windows"),
            (F.col("line") - shift).alias("phase"),
            F.xxhash64(shared_bytes).alias("anchor"),
            F.unhex(F.md5(content)).alias("fingerprint"),
            content.alias("bytes"),
        )

    def _pass_on(
        self, passages: DataFrame, distinct: DataFrame, distinct_marks: DataFrame
    ) -> DataFrame:
        """Propagate each distinct passage's marks to the owners of all its occurrences."""
        position = F.struct("doc", "start")
        duplicated = distinct.filter("copies > 1").select(
            "fingerprint", position.alias("earliest")
        )
        marks_lookup = materialize_summary(
            distinct_marks.select(
                F.col("owner").alias("fingerprint"),
                F.struct("first", "end").alias("mark"),
            )
            .unionByName(duplicated, allowMissingColumns=True)
            .groupBy("fingerprint")
            .agg(
                F.collect_list("mark").alias("marks"),
                F.min("earliest").alias("earliest"),
            )
        )
        is_duplicate = (
            position != F.col("earliest")
            if self.keep_first
            else F.isnotnull("earliest")
        )
        full_range = F.array(F.struct(F.lit(0), "windows")).cast(_SPANS_TYPE)
        marks = F.when(is_duplicate, full_range).otherwise(F.col("marks"))
        return (
            lookup_join(
                passages.drop("bytes", "anchor", "phase"),
                marks_lookup,
                ["fingerprint"],
                "inner",
            )
            .select("owner", "shift", F.inline(marks))
            .select(
                "owner",
                *(
                    (F.col("shift") + F.col(bound)).alias(bound)
                    for bound in ("first", "end")
                ),
            )
        )

    def _merge(self, marks: DataFrame) -> DataFrame:
        """Convert each document's marks to byte spans, merging overlapping and adjacent ones."""
        doc_window = Window.partitionBy("doc").orderBy("start", "end")
        prev_max_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            marks.withColumn("end", self._length(F.col("end")))
            .toDF("doc", "start", "end")
            .withColumn("after_gap", F.col("start") > prev_max_end)
            .withColumn("span", F.count_if("after_gap").over(doc_window))
            .groupBy("doc", "span")
            .agg(
                F.struct(
                    F.min("start").alias("start"), F.max("end").alias("end")
                ).alias("bounds")
            )
            .groupBy("doc")
            .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
        )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    boundaries = [
        0,
        *(span[bound] for span in spans for bound in ("start", "end")),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in batched(boundaries, 2))


def _text_outside_spans(spans: Column, data: Column) -> Column:
    """Return the text outside ``spans``, extending each segment to UTF-8 character boundaries."""

    def align_offset(offset: Column, step: int) -> Column:
        """Return the nearest character boundary in the direction of ``step``."""
        candidates = F.sequence(offset, offset + 3 * step)
        boundaries = F.filter(
            candidates,
            lambda pos: ~data.substr(pos + 1, F.lit(1)).between(b"\x80", b"\xbf"),
        )
        return F.coalesce(F.get(boundaries, 0), offset)

    def shrink_span(span: Column) -> Column:
        return F.struct(
            align_offset(span["start"], 1).alias("start"),
            align_offset(span["end"], -1).alias("end"),
        )

    aligned = F.filter(
        F.transform(spans, shrink_span), lambda span: span["start"] < span["end"]
    )
    starts = F.array_prepend(aligned["end"], 0)
    ends = F.concat(aligned["start"], F.array(F.length(data)))
    segments = F.zip_with(
        starts, ends, lambda start, end: data.substr(start + 1, end - start)
    )
    return F.array_join(segments.cast("array<string>"), "")


def _run_starts(values: np.ndarray) -> list[int]:
    return [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()]


def _extract_passages(text: bytes, min_length: int) -> Iterator[tuple]:
    """Yield ``(start, windows, phase, anchor, fingerprint)`` for each passage in ``text``."""
    anchor_length = max(min_length // 4, 1)
    for base in range(0, len(text) - min_length + 1, BLOCK_BYTES):
        chunk = text[base : base + BLOCK_BYTES + min_length - 1]
        anchors = _anchor_positions(chunk, min_length, anchor_length)
        starts = _run_starts(anchors)
        for (first, end), pos in zip(
            pairwise([*starts, len(anchors)]), anchors[starts].tolist(), strict=True
        ):
            anchor = xxhash.xxh3_64_intdigest(chunk[pos : pos + anchor_length]) >> 1
            fingerprint = xxhash.xxh3_128_digest(chunk[first : end + min_length - 1])
            yield base + first, end - first, pos - first, anchor, fingerprint


def _anchor_positions(text: bytes, min_length: int, anchor_length: int) -> np.ndarray:
    """Return the start offset of each window's minimizer.

    Candidates are ranked by the hash of their first eight bytes, and ties go to the leftmost.
    """
    prefixes = sliding_uint64(text)[: len(text) - anchor_length + 1] << 8 * max(
        8 - anchor_length, 0
    )
    minima = prefixes * 0x9E3779B97F4A7C15 >> 32 << 32 | np.arange(
        len(prefixes), dtype=np.uint64
    )
    covered = 1
    n_candidates = min_length - anchor_length + 1
    while step := min(covered, n_candidates - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)
