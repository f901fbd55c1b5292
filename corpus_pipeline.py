"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous stage. Results are materialized to the cluster's shared
storage, so losing an executor never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.exact_dedup import drop_exact_duplicates
from forecourt.llm.language_id import drop_rejected, fit_language_model
from forecourt.llm.near_dedup import drop_near_duplicates
from forecourt.llm.queries import read_documents, training_layout, plan_training_mix
from forecourt.llm.resemblance import Resemblance
from forecourt.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the labelled data.

    Null and empty texts are dropped. Unlabelled rows are excluded from fitting but are still scored.
    Duplicate rows are either all kept or all dropped.
    """
    return drop_rejected(docs, fit_language_model(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id.

    Null text is treated as empty, null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no words or no id never match and are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_near_duplicates(docs, Resemblance(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to meet its budget; repeated documents keep their id.

    Null is treated as its own source, and null or empty texts use no budget. The document that exhausts a
    budget is truncated in its last epoch; rows with the same id and source share that truncation.
    """
    return plan_training_mix(docs).documents(recount={"n_chars": F.char_length})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including repeated rows, a position in a training sequence.

    A null or empty text yields one chunk, the end token. Only texts longer than a sequence are split.
    """
    return training_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_first_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return one row per packed chunk.

    Every stage reads full texts regardless of length and returns no rows for empty input. All stages but
    the last pass extra columns through unchanged, regardless of their names.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
