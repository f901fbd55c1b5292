"""Near-duplicate detection with SetSketch and locality-sensitive hashing (LSH).

1. Sketch every text and deduplicate identical shingle sets, keeping the first document.
2. Assign the remaining documents to buckets by LSH banding of the registers.
3. Select candidates within each bucket by a maximum-likelihood Jaccard estimate, then fetch only their
   texts and verify them on the full shingle sets.
4. Compute the connected components of the verified edges.

No task loads an entire large bucket, and candidate pairs are never materialized as rows. The unit of work
is a tile, which has a bounded amount of text and emits at most one edge per member. A small bucket is one
tile. A large bucket is hash-partitioned into blocks, differently in each band, and comparing within a few
of those is enough to connect a large cluster of near duplicates. Members with too many unique shingles,
such as pages that share only a template, are then pruned by shingle counts. Only members still outside a
bucket's largest component are compared against all of its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.bloom import BloomFilter, sparse_join, texts_for
from forecourt.llm.columns import wrap_rows_in_struct, document_key, text_bytes
from forecourt.llm.resemblance import BAND_BYTES, Resemblance
from forecourt.llm.set_sketch import sketch
from forecourt.llm.tasks import Batches, map_batches, map_groups, iter_text_blocks
from forecourt.operators.graph import connected_components
from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import materialize, materialize_summary

_DOC_FIELD_SCHEMA = "doc struct<doc_id: long, version: int>"
# A document's weight is its shingle count plus this overhead, which also bounds the documents per block.
_BASE_WEIGHT = 1024
# The number of large buckets per document used in the initial intra-block pass.
_TRIAL_BUCKETS = 3


def find_near_copies(
    docs: DataFrame,
    resemblance: Resemblance = Resemblance(),
    *,
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.
    Words are split on ASCII whitespace, with A to Z lowercased. Null texts and texts without words have no
    shingles and no edges; rows with a null id have no edges either. Rows that share an id are each compared
    by their own text, and may merge each other's components. Other columns are ignored, and empty input
    gives empty output. ``block_shingles`` sets the block size and does not affect the result.
    """
    return _find_duplicate_components(docs, resemblance, block_shingles).drop("doc")


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: Resemblance = Resemblance(),
    *,
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """Return the rows that ``find_near_copies`` keeps, with all columns, including repeats of those rows."""
    duplicate_keys = materialize(
        _find_duplicate_components(docs, resemblance, block_shingles)
        .filter("NOT kept")
        .select("doc")
    )
    return sparse_join(
        wrap_rows_in_struct(docs, document_key()), duplicate_keys, "doc", "left_anti"
    ).select("row.*")


def _find_duplicate_components(
    docs: DataFrame, resemblance: Resemblance, block_shingles: int
) -> DataFrame:
    texts = docs.select(document_key(), text_bytes())
    sketches = materialize(_sketch_texts(texts, resemblance))
    is_eligible = F.isnotnull("doc.doc_id") & (F.col("n_shingles") > 0)
    nodes = materialize_summary(
        sketches.filter(is_eligible)
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("doc").alias("doc"), F.first("sketch").alias("sketch"))
    )
    members = _find_bucket_members(nodes, resemblance, block_shingles)
    large_bucket_members = members.filter("blocks > 1").drop("blocks")
    # Scan the sketches and texts once each, keeping everything that later steps may need.
    member_sketches = materialize_summary(
        _prefilter_by_doc(nodes.drop("fingerprint"), members)
    )
    candidates = _find_candidates(
        _build_intra_block_tiles(members), member_sketches, resemblance
    )
    texts = materialize(
        _prefilter_by_doc(
            texts, candidates.select("doc").union(large_bucket_members.select("doc"))
        )
    )
    components = _compute_components(
        _verify_candidate_edges(candidates, texts, resemblance)
    )

    if not large_bucket_members.isEmpty():
        unresolved = _find_unresolved_members(
            _with_group(large_bucket_members, components), block_shingles
        )
        if not unresolved.isEmpty():
            unresolved = _find_unresolved_members(
                _prune_unmatchable_members(unresolved, texts, resemblance),
                block_shingles,
            )
        if not unresolved.isEmpty():
            candidates = _find_candidates(
                _tiles_across_blocks(unresolved), member_sketches, resemblance
            )
            edges = materialize_summary(
                _verify_candidate_edges(candidates, texts, resemblance).distinct()
            )
            components = (
                components
                if edges.isEmpty()
                else _compute_components(edges.union(components))
            )

    fingerprint_groups = _with_group(
        nodes.select("fingerprint", "doc"), components
    ).select("fingerprint", "group")
    eligible = sketches.filter(is_eligible).select("doc", "n_shingles", "fingerprint")
    singletons = sketches.filter(~is_eligible).select(
        "doc", "n_shingles", F.col("doc.doc_id").alias("group")
    )
    assigned = (
        lookup_join(eligible, fingerprint_groups, ["fingerprint"], "inner")
        .drop("fingerprint")
        .unionByName(singletons)
    )
    is_kept = F.equal_null("doc.doc_id", "group").alias("kept")
    return assigned.select(
        "doc", "doc.doc_id", "n_shingles", F.col("group").alias("component_id"), is_kept
    )


def _sketch_texts(texts: DataFrame, resemblance: Resemblance) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[list]:
        registers = resemblance.registers
        for block in iter_text_blocks(batches):
            shingle_sets = list(resemblance.shingle_sets(block["text"]))
            yield [
                block["doc"],
                [len(shingles) for shingles in shingle_sets],
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                [sketch(shingles, registers).tobytes() for shingles in shingle_sets],
            ]

    return map_batches(
        texts,
        sketch_batches,
        f"{_DOC_FIELD_SCHEMA}, n_shingles long, fingerprint binary, sketch binary",
    )


def _find_bucket_members(
    nodes: DataFrame, resemblance: Resemblance, block_shingles: int
) -> DataFrame:
    """Return a row per document and shared LSH ``bucket``, with the number of ``blocks`` the bucket needs."""
    band = F.explode(F.sequence(F.lit(0), F.lit(resemblance.bands - 1))).alias("band")
    band_registers = F.col("sketch").substr(
        F.col("band") * BAND_BYTES + 1, F.lit(BAND_BYTES)
    )
    bucket = F.xxhash64("band", band_registers).alias("bucket")
    banded = nodes.select("*", band).select("doc", "n_shingles", "band", bucket)
    n_blocks = F.ceil(_total_weight(block_shingles) / block_shingles)
    shared_buckets = materialize_summary(
        banded.groupBy("bucket")
        .agg(F.count("*").alias("members"), n_blocks.alias("blocks"))
        .filter("members > 1")
        .drop("members")
    )
    prefiltered = materialize(
        BloomFilter.of(shared_buckets, "bucket").split(banded, "bucket")[0]
    )
    return materialize(lookup_join(prefiltered, shared_buckets, ["bucket"], "inner"))


def _total_weight(block_shingles: int) -> Column:
    return F.sum(F.least(F.col("n_shingles") + _BASE_WEIGHT, F.lit(block_shingles)))


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc"), block_count_col)


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build a tile per small bucket and per trial block, deduplicating tiles with the same members."""
    is_single_block = F.col("blocks") == 1
    bucket_rank = F.row_number().over(Window.partitionBy("doc").orderBy("band"))
    trial_members = (
        members.filter(~is_single_block)
        .withColumn("turn", bucket_rank)
        .filter(F.col("turn") <= _TRIAL_BUCKETS)
    )
    return (
        members.filter(is_single_block)
        .unionByName(trial_members.drop("turn"))
        .withColumn(
            "earlier_bands", F.when(is_single_block, F.col("band")).otherwise(0)
        )
        .groupBy("bucket", _block_id("blocks"), "earlier_bands")
        .agg(F.sort_array(F.collect_list("doc")).alias("docs"))
        .groupBy("docs")
        .agg(F.min("earlier_bands").alias("earlier_bands"))
        .withColumn("tile", F.unhex(F.md5(F.to_json("docs"))))
        .select("tile", "earlier_bands", F.explode("docs").alias("doc"))
        .withColumns(
            {"group": F.col("doc.doc_id"), "seeks": F.lit(True), "sought": F.lit(True)}
        )
    )


def _find_unresolved_members(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return the members of buckets that span multiple groups.

    Adds the bucket's largest group by weight (``main``), its minimum shingle count (``smallest``), and the
    block counts for all members (``blocks``) and for those outside the main group (``stray_blocks``).
    """
    members = materialize(members)
    weight = F.col("weight")
    unresolved_buckets = (
        members.groupBy("bucket", "group")
        .agg(
            _total_weight(block_shingles).alias("weight"),
            F.min("n_shingles").alias("smallest"),
        )
        .groupBy("bucket")
        .agg(
            F.max(F.struct(weight, "group"))["group"].alias("main"),
            F.min("smallest").alias("smallest"),
            F.ceil(F.sum(weight) / block_shingles).alias("blocks"),
            F.ceil((F.sum(weight) - F.max(weight)) / block_shingles).alias(
                "stray_blocks"
            ),
        )
        .filter("stray_blocks > 0")
    )
    return lookup_join(
        members, materialize_summary(unresolved_buckets), ["bucket"], "inner"
    )


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Drop members that would miss the threshold even if one document had all their non-unique shingles."""

    def explode_shingles(batches: Batches) -> Iterator[list]:
        for block in iter_text_blocks(batches):
            shingle_sets = list(resemblance.shingle_sets(block["text"]))
            doc_keys = block["doc"].take(
                np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
            )
            yield [*doc_keys.flatten(), np.concatenate(shingle_sets).view(np.int64)]

    unique_counts = (
        map_batches(
            texts_for(members, texts),
            explode_shingles,
            "doc_id long, version int, shingle long",
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in ("doc_id", "version")),
        )
        .filter("holders = 1")
        .groupBy(F.struct("doc_id", "version").alias("doc"))
        .agg(F.count("*").alias("own"))
    )
    size = F.col("n_shingles")
    max_intersection = size - F.coalesce("own", F.lit(0))
    min_union = size + F.greatest(F.col("smallest") - max_intersection, F.lit(0))
    matchable = members.join(unique_counts, "doc", "left").filter(
        100 * max_intersection >= resemblance.percent * min_union
    )
    return matchable.select("doc", "n_shingles", "band", "bucket", "group")


def _tiles_across_blocks(members: DataFrame) -> DataFrame:
    """Build a tile per bucket, probe block (members outside the main group) and target block (all members)."""

    def replicate_side(rows: DataFrame, is_probe: bool) -> DataFrame:
        count_col, other_count_col = (
            ("stray_blocks", "blocks") if is_probe else ("blocks", "stray_blocks")
        )
        replicated = rows.withColumn(
            "facing", F.explode(F.sequence(F.lit(0), F.col(other_count_col) - 1))
        )
        block_pair = (
            (_block_id(count_col), "facing")
            if is_probe
            else ("facing", _block_id(count_col))
        )
        return replicated.select(
            F.concat_ws("/", "bucket", *block_pair).cast("binary").alias("tile"),
            F.col("band").alias("earlier_bands"),
            "doc",
            "group",
            F.lit(is_probe).alias("seeks"),
            F.lit(not is_probe).alias("sought"),
        )

    return replicate_side(
        members.filter(F.col("group") != F.col("main")), True
    ).unionByName(replicate_side(members, False))


def _prefilter_by_doc(rows: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Keep rows whose ``doc`` is in ``doc_keys``, plus a few Bloom filter false positives."""
    return BloomFilter.of(doc_keys, "doc").split(rows, "doc")[0]


def _find_candidates(
    tiles: DataFrame, nodes: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Return each tile's members that pass the sketch filter, with a bitmap of their candidate ``partners``."""

    def filter_tile(rows: Iterator) -> Iterator[tuple]:
        members = list(rows)
        yield from (
            (
                members[index].tile,
                index,
                members[index].doc,
                members[index].group,
                partners,
            )
            for index, partners in resemblance.candidates(members)
        )

    tile_sketches = nodes.join(materialize_summary(tiles), "doc")
    schema = f"tile binary, place int, {_DOC_FIELD_SCHEMA}, group long, partners binary"
    return materialize(
        map_groups(tile_sketches, "tile", ["sought", "doc"], filter_tile, schema)
    )


def _verify_candidate_edges(
    candidates: DataFrame, texts: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Verify candidates against their full texts and return the edges between their groups."""

    def verify_tile(rows: Iterator) -> Iterator[tuple]:
        return resemblance.links(list(rows))

    with_texts = candidates.join(texts_for(candidates, texts), "doc")
    return map_groups(with_texts, "tile", ["place"], verify_tile, "a long, b long")


def _compute_components(edges: DataFrame) -> DataFrame:
    return materialize_summary(connected_components(edges).select("node", "component"))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = rows.join(groups, F.col("doc.doc_id") == F.col("node"), "left")
    return joined.select(
        *rows.columns, F.coalesce("component", "doc.doc_id").alias("group")
    )
