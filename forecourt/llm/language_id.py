"""Language identification with a nearest-centroid classifier.

Each text is represented as a normalised TF-IDF vector of its letter n-grams. Each language is clustered
into several centroids to cover different scripts or registers. The predicted language is that of the
centroid with the highest cosine similarity. A text is rejected if its similarity is much lower than is
typical for that language and text length. Thresholds depend on length because short texts have low
similarity to every centroid, so a single threshold would reject them.
Invalid UTF-8 bytes act as word separators, like any other non-letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.bloom import sparse_join
from forecourt.llm.columns import (
    wrap_rows_in_struct,
    doc_id,
    document_key,
    valid_utf8_text,
)
from forecourt.llm.model_files import read_arrays, write_arrays
from forecourt.llm.ngram_vectors import (
    DIMENSIONS,
    Vector,
    cluster,
    count_ngrams,
    to_code_points,
    l2_normalize,
    vectorize,
)
from forecourt.llm.tasks import map_groups, map_rows
from forecourt.operators.ordering import top_n_per_group
from forecourt.sources.scratch import materialize

UNDETERMINED = "und"
# Limits the broadcast model to 128 MB.
MAX_CENTROIDS = 1024

# Text lengths at which the similarity thresholds are calibrated.
_EXCERPT_LENGTHS = (4, 16, 64, 256, 1024)
_OUTLIER_FRACTION = 0.02
_TEXTS_PER_CENTROID = 20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with one ``languages`` entry, ``centroids`` column and ``floors`` row per centroid.

    ``floors`` holds the cosine similarity thresholds that 98% of the language's texts meet at each
    excerpt length.
    """

    idf: np.ndarray
    languages: Sequence[str]
    centroids: np.ndarray
    floors: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for later use on unlabelled corpora. ``path`` must not already contain a model."""
        write_arrays(spark, path, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        arrays = read_arrays(spark, path)
        return cls(
            arrays["idf"],
            tuple(arrays["languages"].tolist()),
            arrays["centroids"],
            arrays["floors"],
        )

    def classify(self, text: str, tolerance: float) -> tuple[str, float, bool]:
        """Return the language, the cosine similarity to the nearest centroid, and a rejection flag."""
        code_points = to_code_points(text)
        if not len(code_points) or not self.languages:
            return UNDETERMINED, 0.0, not len(code_points)
        similarities = vectorize(code_points, self.idf).dot(self.centroids)
        nearest = similarities.argmax()
        threshold = np.interp(
            np.log(len(code_points)), np.log(_EXCERPT_LENGTHS), self.floors[nearest]
        )
        score = min(float(similarities[nearest]), 1.0)
        return self.languages[nearest], score, bool(score < (1 - tolerance) * threshold)


def fit_language_model(
    docs: DataFrame, *, centroids: int = 4, texts_per_language: int = 2000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. The centroids are fitted on at most
    ``texts_per_language`` distinct texts per language, sampled by hash, with one task per language.
    Empty input produces a model with no languages.
    """
    labelled_df = (
        docs.select(F.col("lang").cast("string"), valid_utf8_text())
        .filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
        .withColumn("key", F.xxhash64("lang", "text"))
    )
    idf = _inverse_document_frequencies(labelled_df.select("text"))
    # Spark only applies a per-group limit before the shuffle up to 1,000 rows, so split larger samples into buckets.
    num_buckets = math.ceil(texts_per_language / 1000)
    keys_df = labelled_df.select(
        "lang", "key", F.pmod("key", F.lit(num_buckets)).alias("part")
    ).distinct()
    top_keys_df = top_n_per_group(
        keys_df, ["lang", "part"], ["key"], texts_per_language // num_buckets, "place"
    )
    sample_keys_df = materialize(top_keys_df)
    if sample_keys_df.select("lang").distinct().count() * centroids > MAX_CENTROIDS:
        raise ValueError(
            f"these languages would have more than {MAX_CENTROIDS} centroids in all"
        )
    sample_df = sparse_join(
        labelled_df, sample_keys_df.select("key"), "key", "left_semi"
    ).distinct()

    def fit_language(rows: Iterator) -> Iterator[tuple]:
        vectors, excerpts = [], []
        for row in rows:
            chars = to_code_points(row.text)
            vectors.append(vectorize(chars, idf))
            starts = [
                row.key % max(len(chars) - length, 1) for length in _EXCERPT_LENGTHS
            ]
            excerpts.append(
                [
                    chars[n:][:length].copy()
                    for n, length in zip(starts, _EXCERPT_LENGTHS, strict=True)
                ]
            )
        assignments, sums = cluster(
            vectors, np.clip(len(vectors) // _TEXTS_PER_CENTROID, 1, centroids)
        )
        excerpt_vectors = (
            [vectorize(excerpt, idf) for excerpt in doc_excerpts]
            for doc_excerpts in excerpts
        )
        thresholds = _compute_cosine_thresholds(
            vectors, excerpt_vectors, assignments, sums
        )
        yield from (
            (row.lang, cluster_id, sums[:, cluster_id], thresholds)
            for cluster_id in np.unique(assignments)
        )

    schema = "lang string, cluster long, total array<float>, floors array<double>"
    clusters = map_groups(sample_df, "lang", ["key"], fit_language, schema).toArrow()
    sorted_clusters = clusters.sort_by(
        [("lang", "ascending"), ("cluster", "ascending")]
    )
    languages = sorted_clusters["lang"].to_numpy()
    sums, thresholds = (
        sorted_clusters[name].combine_chunks().flatten().to_numpy()
        for name in ("total", "floors")
    )
    sums, thresholds = sums.reshape(-1, DIMENSIONS).T, thresholds.reshape(
        -1, len(_EXCERPT_LENGTHS)
    )
    is_valid = _label_consistency_mask(languages, sums)
    return LanguageModel(
        idf,
        tuple(languages[is_valid]),
        l2_normalize(sums[:, is_valid]).copy(),
        thresholds[is_valid],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, tolerance: float = 0.4
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` for each input row.

    Predictions depend only on the full text, and ties go to the language that sorts first. A text is
    rejected if its score is below ``1 - tolerance`` times the language's threshold. Null texts and texts
    without letters are labelled ``und`` with score 0 and rejected. A model with no languages also labels
    all other texts ``und``, but does not reject them. Null and duplicate IDs are passed through, other
    columns are ignored, and empty input produces empty output.
    """
    keyed_df = docs.select(doc_id().alias("key"), valid_utf8_text())
    return _classify(keyed_df, model, tolerance).withColumnRenamed("key", "doc_id")


def drop_rejected(
    docs: DataFrame, model: LanguageModel, *, tolerance: float = 0.4
) -> DataFrame:
    """Return the rows that ``identify_languages`` accepts, with all columns unchanged."""
    keyed_df = docs.select(document_key().alias("key"), valid_utf8_text())
    rejected_df = materialize(
        _classify(keyed_df, model, tolerance).filter("rejected").select("key")
    )
    return sparse_join(
        wrap_rows_in_struct(docs, document_key().alias("key")),
        rejected_df,
        "key",
        "left_anti",
    ).select("row.*")


def _classify(texts_df: DataFrame, model: LanguageModel, tolerance: float) -> DataFrame:
    broadcast_model = texts_df.sparkSession.sparkContext.broadcast(model)

    def classify_rows(rows: Iterator) -> Iterator[tuple]:
        return (
            (row.key, *broadcast_model.value.classify(row.text, tolerance))
            for row in rows
        )

    key_type = texts_df.schema["key"].dataType.simpleString()
    return map_rows(
        texts_df,
        classify_rows,
        f"key {key_type}, lang_pred string, score double, rejected boolean",
    )


def _inverse_document_frequencies(texts_df: DataFrame) -> np.ndarray:
    def count_documents(rows: Iterator) -> Iterator[tuple]:
        """Count the documents containing each feature. An extra last entry holds the total document count."""
        counts = np.zeros(DIMENSIONS + 1, np.int64)
        for row in rows:
            counts[count_ngrams(to_code_points(row.text))[0]] += 1
            counts[DIMENSIONS] += 1
        return zip(
            np.flatnonzero(counts).tolist(), counts[counts > 0].tolist(), strict=True
        )

    partial_counts_df = map_rows(texts_df, count_documents, "feature int, texts long")
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    counts = np.zeros(DIMENSIONS + 1)
    counts[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + counts[DIMENSIONS]) / (1 + counts[:DIMENSIONS]))).astype(
        np.float32
    )


def _compute_cosine_thresholds(
    vectors: Sequence[Vector],
    excerpt_vectors: Iterator[Sequence[Vector]],
    assignments: np.ndarray,
    sums: np.ndarray,
) -> np.ndarray:
    """Return a low quantile of the leave-one-out nearest-centroid similarity for each excerpt length."""
    squared_norms = np.square(sums, dtype=np.float64).sum(axis=0)
    similarities = []
    for vector, excerpts, cluster_id in zip(
        vectors, excerpt_vectors, assignments, strict=True
    ):
        is_assigned = np.arange(len(squared_norms)) == cluster_id
        dense = np.zeros(DIMENSIONS, np.float32)
        dense[vector.features] = vector.weights
        # A sum of one or more non-negative unit vectors has a norm of at least 1.
        norms = np.sqrt(
            np.maximum(squared_norms - is_assigned * (2 * vector.dot(sums) - 1), 1)
        )
        similarities.append(
            [
                ((x.dot(sums) - is_assigned * x.dot(dense)) / norms).max()
                for x in excerpts
            ]
        )
    return np.quantile(similarities, _OUTLIER_FRACTION, axis=0)


def _label_consistency_mask(languages: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return a mask of the clusters nearest to their own language's mean. The rest hold mislabelled texts."""
    language_means = l2_normalize(
        sums @ (languages[:, None] == languages).astype(np.float32)
    )
    similarities = l2_normalize(sums).T @ language_means
    return similarities.diagonal() >= similarities.max(axis=1, initial=0) - 1e-4
