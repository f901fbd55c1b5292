"""Tests for language identification accuracy on held-out texts."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import ngram_vectors, queries
from forecourt.llm.language_id import (
    LanguageModel,
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import make_corpus, edge_case_rows, generate_text
from tests.support import to_multiset, read_export

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two languages, one of which has two scripts and about 10% label noise."""
    script_labels = [("north", "twin"), ("east", "twin"), ("south", "south")] * 60 + [
        ("south", "twin")
    ] * 12
    rows = [
        (n, generate_text(n, 20 + 3 * (n % 50), script), lang)
        for n, (script, lang) in enumerate(script_labels)
    ]
    invalid_rows = [(None, "1234", "digits"), (1, "abc", None), (2, None, "x")]
    return fit_language_model(make_corpus(spark, rows + invalid_rows, DOCUMENT_SCHEMA))


def test_classifies_held_out_documents_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_export(larger_sample_dir, "documents")
    }
    predictions = queries.predicted_languages(spark, larger_sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in true_labels if zlib.crc32(str(n).encode()) % 3 == 1
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.95
    )
    assert np.mean([row.rejected for row in held_out]) < 0.02
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )

    corrupted_label = F.when(
        F.col("doc_id").isin([row.doc_id for row in held_out]), "xx"
    ).otherwise(F.col("lang"))
    relabelled_df = queries.read_documents(spark, larger_sample_dir).withColumn(
        "lang", corrupted_label
    )
    relabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(
        queries.predicted_languages(spark, str(tmp_path))
    ) == to_multiset(predictions)


@pytest.mark.parametrize("words", [3, 30, 3000])
def test_classifies_each_script_despite_label_noise(model, words):
    assert set(model.languages) == {"twin", "south"}
    for script, language in {"north": "twin", "east": "twin", "south": "south"}.items():
        predictions = [
            model.classify(generate_text(seed, words, script).upper(), 0.4)
            for seed in range(500, 530)
        ]
        assert {(predicted, rejected) for predicted, _, rejected in predictions} == {
            (language, False)
        }


def test_unknown_language_texts_get_a_prediction_but_are_rejected(model):
    for text in (
        "το γρήγορο καφέ σκυλί πηδά πάνω από τον φράχτη",
        "qxw wxq xxq " * 30,
        "字の森" * 40,
    ):
        language, _, rejected = model.classify(text, 0.4)
        assert language in model.languages and rejected


def test_handles_edge_case_rows(spark, model):
    rows = [*edge_case_rows()[:-1], (5, "12 + 34 = ²"), (None, None)]
    docs_df = make_corpus(spark, rows)
    letter_flags = [any(map(str.isalpha, text or "")) for _, text in rows]
    assert to_multiset(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "rejected"
    ) == to_multiset(
        (doc_id, "twin" if has_letter else "und", not has_letter)
        for (doc_id, _), has_letter in zip(rows, letter_flags, strict=True)
    )
    assert to_multiset(drop_rejected(docs_df, model)) == to_multiset(
        docs_df.filter(F.col("text").rlike("[a-z]"))
    )


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    code_points = ngram_vectors.to_code_points(generate_text(1, 300))
    unchunked = ngram_vectors.count_ngrams(code_points)
    assert unchunked[1].sum() == 3 * len(code_points) - 3
    monkeypatch.setattr(ngram_vectors, "_CHUNK", 7)
    assert np.array_equal(ngram_vectors.count_ngrams(code_points), unchunked)


def test_fits_one_text_per_language_and_breaks_ties_alphabetically(spark):
    rows = [(1, "kari sto", "b"), (2, "kari sto", "a"), (3, "lami", "c")]
    minimal_model = fit_language_model(make_corpus(spark, rows, DOCUMENT_SCHEMA))
    assert [minimal_model.classify(text, 0.4)[::2] for text in ("kari", "lamicho")] == [
        ("a", False),
        ("c", False),
    ]


def test_empty_corpus_produces_model_without_languages(spark):
    empty_df = make_corpus(spark, [], DOCUMENT_SCHEMA)
    empty_model = fit_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).isEmpty()
    assert empty_model.classify("kari", 0.4) == ("und", 0.0, False)


def test_invalid_utf8_bytes_act_as_word_separators(spark, model):
    # The corrupted bytes are synthetic test data.
    text = generate_text(1, 60, "south")
    rows = [(1, text.encode()), (1, text.encode().replace(b" ", b"\xff")), (2, b"\xc3")]
    docs_df = make_corpus(spark, rows, "doc_id long, text binary").withColumn(
        "text", F.col("text").cast("string")
    )
    valid_row, corrupted_row, no_letters_row = sorted(
        identify_languages(docs_df, model).collect()
    )
    assert valid_row == corrupted_row and valid_row.lang_pred == "south"
    assert no_letters_row.lang_pred == "und"


def test_saved_model_round_trips_and_is_not_overwritten(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    for text in (
        generate_text(1, 40, "east"),
        generate_text(2, 5, "south"),
        "το γρήγορο",
        "",
    ):
        assert loaded_model.classify(text, 0.4) == model.classify(text, 0.4)
    with pytest.raises(FileExistsError):
        loaded_model.save(spark, str(tmp_path))
