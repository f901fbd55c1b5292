"""Read and write token ids as flat binary files that a training loop can memory-map.

A corpus is a directory of shards, range-partitioned and sorted by ``doc_id``. All values are little-endian:

* ``<shard>.tokens``: the concatenated token ids of the shard's documents, as uint16 if every vocabulary id
  fits, otherwise uint32;
* ``<shard>.offsets``: the start offset of each document plus the final end offset, as uint64;
* ``<shard>.docs``: the non-null ``doc_id`` values, as int64;
* ``manifest``: a Parquet table with one row per shard. ``base`` is the token count of all preceding
  shards, so ``base + offset`` is a global position in the corpus.

Each task attempt writes to unique file names. The manifest is written last and lists only the attempts that
Spark accepted, so executor loss can leave orphaned files but cannot corrupt the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain, pairwise
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.columns import doc_id, text_bytes
from forecourt.llm.tasks import Batches, to_binary_array, map_batches
from forecourt.llm.tokens import ID_TYPE, Vocabulary
from forecourt.sources.files import Folder, literal_path
from forecourt.sources.scratch import materialize

_MANIFEST = "manifest"
_SHARD_SCHEMA = "shard int, name string, id_bytes int, n_docs long, n_tokens long"
_OFFSET_TYPE = np.dtype("<u8")
_DOC_ID_TYPE = np.dtype("<i8")
_IDS_PER_BATCH = 1 << 21
# Length of the text prefix used as a secondary partition key to spread duplicate or null ids across shards.
_PREFIX_BYTES = 64


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, path: str, *, shards: int | None = None
) -> None:
    """Tokenize documents (``doc_id``, ``text``) and write a new corpus to ``path``.

    ``path`` must be accessible from all executors. Null or empty text encodes to just the end-of-document
    token. Rows with duplicate ids are all written, ordered by text, and null ids sort last. Empty input
    produces a corpus with no shards. ``shards`` caps the shard count and defaults to the number of shuffle
    partitions. An existing corpus is never overwritten.
    """
    spark = docs.sparkSession
    target = Folder(spark, path)
    if target.exists(_MANIFEST):
        raise FileExistsError(f"{path} already holds a corpus")
    folder = target.qualified_path()
    id_type = np.dtype("<u2" if vocabulary.largest_id() < 1 << 16 else "<u4")
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def write_shard(batches: Batches) -> Iterator[list]:
        blocks = broadcast_vocab.value.encode(batches)
        if (first_block := next(blocks, None)) is not None:
            shard = TaskContext.get().partitionId()
            name = f"shard-{shard:06}-{uuid4().hex}"
            counts = _write_shard_files(
                f"{folder}/{name}", chain([first_block], blocks), id_type
            )
            yield [[value] for value in (shard, name, id_type.itemsize, *counts)]

    by_id = F.asc_nulls_last("doc_id")
    text_prefix = F.substring("text", 1, _PREFIX_BYTES)
    sorted_docs = (
        docs.select(doc_id(), text_bytes())
        .repartitionByRange(
            shards or _get_shuffle_partitions(spark), by_id, text_prefix
        )
        .sortWithinPartitions(by_id, "text")
    )
    manifest = materialize(map_batches(sorted_docs, write_shard, _SHARD_SCHEMA))
    # This window only processes one row per shard.
    base = F.sum("n_tokens").over(
        Window.partitionBy("id_bytes").orderBy("shard")
    ) - F.col("n_tokens")
    manifest.withColumn("base", base).write.parquet(f"{folder}/{_MANIFEST}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, regardless of the on-disk width.
    """
    folder = Folder(spark, path).qualified_path()

    def read_shards(batches: Batches) -> Iterator[list]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            tokens, offsets, doc_ids = open_shard(
                f"{folder}/{shard['name']}", shard["id_bytes"]
            )
            batch_starts = np.arange(0, len(tokens), _IDS_PER_BATCH, dtype=_OFFSET_TYPE)
            for start, end in pairwise(
                np.unique([*np.searchsorted(offsets, batch_starts), shard["n_docs"]])
            ):
                bounds = offsets[start : end + 1].astype(np.int64)
                non_null_ids = pa.array(doc_ids[start:end])
                yield [
                    pa.concat_arrays(
                        [
                            non_null_ids,
                            pa.nulls(
                                end - start - len(non_null_ids), non_null_ids.type
                            ),
                        ]
                    ),
                    shard["base"] + bounds[:-1],
                    np.diff(bounds),
                    to_binary_array(
                        tokens[bounds[0] : bounds[-1]].astype(ID_TYPE),
                        bounds - bounds[0],
                    ),
                ]

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        literal_path(f"{folder}/{_MANIFEST}")
    )
    repartitioned = manifest.repartitionById(_get_shuffle_partitions(spark), "shard")
    return map_batches(
        repartitioned, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def open_shard(path: str, id_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's tokens, offsets and document ids, memory-mapped if local and downloaded otherwise."""
    filesystem, stem = _resolve_filesystem(path)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )

    def read_array(suffix: str, dtype: np.dtype) -> np.ndarray:
        with open_file(f"{stem}.{suffix}") as source:
            return np.frombuffer(source.read_buffer(), dtype)

    tokens = read_array("tokens", np.dtype(f"<u{id_bytes}"))
    return tokens, read_array("offsets", _OFFSET_TYPE), read_array("docs", _DOC_ID_TYPE)


def _write_shard_files(
    path: str, blocks: Iterator[tuple], id_type: np.dtype
) -> tuple[int, int]:
    """Stream encoded blocks to a shard's three files and return the document and token counts."""
    filesystem, stem = _resolve_filesystem(path)
    filesystem.create_dir(stem.rpartition("/")[0])
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        tokens, offsets, doc_ids = (
            stack.enter_context(filesystem.open_output_stream(f"{stem}.{suffix}"))
            for suffix in ("tokens", "offsets", "docs")
        )
        offsets.write(np.zeros(1, _OFFSET_TYPE))
        for block, ids, bounds in blocks:
            tokens.write(ids.astype(id_type))
            offsets.write((n_tokens + bounds[1:]).astype(_OFFSET_TYPE))
            doc_ids.write(block["doc_id"].drop_null().to_numpy().astype(_DOC_ID_TYPE))
            n_docs, n_tokens = n_docs + len(block), n_tokens + len(ids)
    return n_docs, n_tokens


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and path."""
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(
        path.replace("s3a:", "s3:", 1) if scheme == "s3a" else path
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
