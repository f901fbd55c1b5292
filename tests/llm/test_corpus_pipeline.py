"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from forecourt.llm.tokens import Vocabulary
from forecourt.sources.scratch import materialize
from tests.llm.corpora import (
    make_corpus,
    replace_random_words,
    edge_case_rows,
    reference_token_ids,
    generate_text,
)
from tests.support import to_multiset

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark):
    languages = enumerate(["north", "south"] * 30, 100)
    clean_rows = [
        (n, generate_text(n, 150, lang), lang, f"site{n % 3}") for n, lang in languages
    ]
    rows_to_drop = [
        (200, "το γρήγορο καφέ σκυλί πηδά πάνω από τον φράχτη", None, "site0"),
        (201, generate_text(100, 150).replace(" ", "\n "), "north", "site1"),
        (202, replace_random_words(generate_text(102, 150), 1, 2), "north", None),
    ]
    edge_cases = [(doc_id, text, None, None) for doc_id, text in edge_case_rows()[:-1]]
    docs_df = make_corpus(
        spark, [*clean_rows, *rows_to_drop, *edge_cases], DOCUMENT_SCHEMA
    )
    stage_dfs = [docs_df.withColumn("n_chars", F.length("text").cast("long"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "unused")))
    *document_dfs, packed_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in document_dfs)

    raw_ids, lang_filtered_ids, exact_deduped_ids, near_deduped_ids, mixed_ids = (
        to_multiset(df, "doc_id") for df in document_dfs
    )
    assert raw_ids - lang_filtered_ids == to_multiset([(1,), (2,), (3,), (200,)])
    assert lang_filtered_ids - exact_deduped_ids == to_multiset([(5,), (201,)])
    assert exact_deduped_ids - near_deduped_ids == to_multiset([(202,)])
    assert set(mixed_ids) <= set(near_deduped_ids)

    deduped_texts, mixed_texts = (
        [row.text for row in df.collect()] for df in document_dfs[-2:]
    )
    assert (
        abs(
            len(" ".join(mixed_texts).split())
            - 1.5 * len(" ".join(deduped_texts).split())
        )
        <= 4
    )
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=0)
    assert packed_df.agg(F.sum("length")).first()[0] == sum(
        len(reference_token_ids(vocabulary, text)) for text in mixed_texts
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    make_corpus(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
