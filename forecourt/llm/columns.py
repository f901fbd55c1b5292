"""Column expressions that cast document fields to the types the operators expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Replace invalid UTF-8 in ``text`` with U+FFFD so Python can decode it, treating null as empty."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def document_key() -> Column:
    """Build a composite key that sorts by id and uses a text hash to disambiguate duplicate or null ids."""
    return F.struct(doc_id(), F.hash(text_or_empty()).alias("version")).alias("doc")


def wrap_rows_in_struct(docs: DataFrame, *keys: Column) -> DataFrame:
    """Select the keys and nest each row in a ``row`` struct to avoid name clashes with temporary columns."""
    return docs.select(*keys, F.struct("*").alias("row"))
