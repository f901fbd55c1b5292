"""Read and write a fitted model's arrays as a single NumPy archive on any Spark-supported file system."""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from forecourt.sources.files import Folder, literal_path

_ARCHIVE_NAME = "arrays.npz"


def write_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write the archive atomically, raising ``FileExistsError`` if it already exists."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    if not Folder(spark, path).create(_ARCHIVE_NAME, buffer.getvalue()):
        raise FileExistsError(f"{path} already holds a model")


def read_arrays(spark: SparkSession, path: str) -> Mapping[str, np.ndarray]:
    archive_df = spark.read.format("binaryFile").load(
        literal_path(f"{path}/{_ARCHIVE_NAME}")
    )
    return np.load(io.BytesIO(archive_df.first().content), allow_pickle=False)
