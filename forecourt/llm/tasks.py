"""Running Python on the executors, over Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import batched, groupby, pairwise
from operator import attrgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.sources.files import Folder
from forecourt.sources.scratch import get_application_folder

Batches = Iterable[pa.RecordBatch]

BLOCK_BYTES = 1 << 20
_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_BATCH = 1024
_ROW_OVERHEAD_BYTES = 64

_shipped_app_ids: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Send this library to the executors, once per application, so that they need not have it installed."""
    context = spark.sparkContext
    if context.applicationId not in _shipped_app_ids:
        folder = Folder(spark, get_application_folder(spark))
        name = f"forecourt-{uuid4().hex}.zip"
        folder.create(name, _build_library_archive())
        context.addPyFile(f"{folder.qualified_path()}/{name}")
        _shipped_app_ids.add(context.applicationId)


@cache
def _build_library_archive() -> bytes:
    package = Path(__file__).resolve().parents[1]
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.write(module, module.relative_to(package.parent))
    return content.getvalue()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterable[Sequence]], ddl: str
) -> DataFrame:
    """Like ``mapInArrow``, for a function that yields the columns of each batch in the order of ``ddl``.

    Unless the session has chosen a size for Arrow batches, this sets it to 8 MB. Both the JVM and the Python
    worker hold several batches per task, and texts fill the default 64 MB.
    """
    spark = rows.sparkSession
    ship_code(spark)
    if spark.conf.get(_BATCH_SIZE_CONF, None) is None:
        spark.conf.set(_BATCH_SIZE_CONF, 8 * BLOCK_BYTES)
    struct = StructType.fromDDL(ddl)
    schema = to_arrow_schema(struct)

    def run(batches: Batches) -> Batches:
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=schema)
        # The worker lives on to run other tasks, and Arrow's allocator would keep all that it ever used.
        pa.default_memory_pool().release_unused()

    run.__name__ = function.__name__
    return rows.mapInArrow(run, struct)


def map_rows(
    rows: DataFrame, function: Callable[[Iterator], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Apply a function from a partition's rows, as named tuples, to tuples in the order of ``ddl``."""

    def run(batches: Batches) -> Iterator[list]:
        for results in batched(function(_iter_records(batches)), _ROWS_PER_BATCH):
            yield list(zip(*results, strict=True))

    run.__name__ = function.__name__
    return map_batches(rows, run, ddl)


def map_groups(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    function: Callable[[Iterator], Iterable[tuple]],
    ddl: str,
) -> DataFrame:
    """Apply a function to the sorted rows of each key.

    Unlike ``applyInArrow``, this sends many small groups in one batch and streams a large one.
    """

    def run(records: Iterator) -> Iterator[tuple]:
        for _, group in groupby(records, attrgetter(key)):
            yield from function(group)

    run.__name__ = function.__name__
    return map_rows(rows.repartition(key).sortWithinPartitions(key, *order), run, ddl)


def _iter_records(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        record = namedtuple("Record", batch.schema.names)
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from map(
                record,
                *(column.to_pylist() for column in batch.slice(start, _ROWS_PER_BATCH)),
            )


def iter_text_blocks(batches: Batches, size: int = BLOCK_BYTES) -> Batches:
    """The batches in slices with about ``size`` bytes of ``text``; a text is never cut."""
    for batch in filter(len, batches):
        lengths = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // size)) + 1
        for start, end in pairwise([0, *cuts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the ``len(texts) + 1`` offsets that bound them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``values`` between consecutive bounds, as a binary array that shares its memory."""
    offsets = pa.py_buffer(np.multiply(bounds, values.itemsize, dtype=np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets that bound consecutive stretches of these lengths, from 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
