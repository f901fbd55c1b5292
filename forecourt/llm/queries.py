"""Entry points that run each operator with production settings, given a session and a table directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.exact_dedup import find_exact_duplicates
from forecourt.llm.language_id import fit_language_model, identify_languages
from forecourt.llm.licenses import COMMON_NOTICES, distinct_labels, scan_licenses
from forecourt.llm.masked_lm import fit_masked_model, score_documents
from forecourt.llm.mixing import MixPlan, cyclic_weights, plan_mix
from forecourt.llm.near_dedup import find_near_copies
from forecourt.llm.neighbours import find_nearest_neighbours
from forecourt.llm.packing import pack_pieces, split_into_pieces
from forecourt.llm.resemblance import Resemblance
from forecourt.llm.substring_dedup import remove_duplicate_substrings
from forecourt.llm.token_files import read_token_files, write_token_files
from forecourt.llm.tokens import Vocabulary
from forecourt.sources.scratch import new_scratch_path

SEQUENCE_LENGTH = 2048


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most 2 epochs."""
    return plan_mix(docs, cyclic_weights([3, 1, 2]), volume=1.5, max_epochs=2)


def training_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = split_into_pieces(
        docs, Vocabulary.load("word_bpe_49k.json", end_id=0), SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding itself."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return one row per piece."""
    return training_layout(read_documents(spark, sf_dir))


def declared_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence labels, permissiveness score and positions of the four common licences."""
    common_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*COMMON_NOTICES)
    )
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size(common_findings).cast("long").alias("n_base"),
        F.array_min(common_findings["word"]).alias("first_word"),
        F.array_max(common_findings["word"]).alias("last_word"),
        F.array_join(distinct_labels(common_findings), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents ``held_out`` from training."""
    docs = read_documents(spark, sf_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the first one with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix."""
    return plan_training_mix(read_documents(spark, sf_dir)).allocation()


def pseudo_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model fitted on the whole corpus."""
    docs = read_documents(spark, sf_dir)
    return score_documents(docs, fit_masked_model(docs))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all occurrences of duplicate 400-byte substrings and summarize each document's remaining text."""
    return remove_duplicate_substrings(
        read_documents(spark, sf_dir), 400, keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity on four-word shingles."""
    return find_near_copies(
        read_documents(spark, sf_dir), Resemblance(shingle_words=4, percent=80)
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, sf_dir),
        Vocabulary.load("byte_bpe_50k.json", end_id=2),
        path,
    )
    tokenized_docs = read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
