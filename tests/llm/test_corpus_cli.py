"""End-to-end tests for the corpus CLI, chaining commands through their output directories."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from forecourt.llm.cli import main
from forecourt.llm.token_files import read_token_files
from tests.llm.corpora import replace_random_words, generate_text

TEXTS = [
    generate_text(1, 150),
    generate_text(2, 150, "south"),
    f"{generate_text(3, 148)} MIT License",
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner, with ``raw`` holding the texts, an exact duplicate and a near-duplicate."""
    texts = [*TEXTS, TEXTS[0], replace_random_words(TEXTS[0], 1, 2)]
    languages = ["north", "south", "north", "north", "north"]
    raw = pa.table(
        {"doc_id": range(5), "text": texts, "lang": languages, "source": languages}
    )
    pq.write_table(raw, tmp_path / "raw")

    def run_command(name, source, target, *options):
        main([name, str(tmp_path / source), str(tmp_path / target), *map(str, options)])
        return tmp_path / target

    return run_command


def read_sorted_column(path, column, sort_key="doc_id"):
    return pq.read_table(path).sort_by(sort_key)[column].to_pylist()


def test_builds_training_data_from_raw_documents(spark, run):
    assert read_sorted_column(run("dedup", "raw", "distinct"), "doc_id") == [0, 1, 2, 4]
    assert read_sorted_column(run("dedup-near", "distinct", "apart"), "text") == TEXTS
    assert read_sorted_column(run("dedup-passages", "raw", "cut"), "text")[:4] == [
        *TEXTS,
        "",
    ]
    mixed_dir = run("mix", "apart", "mixed", "--weight", "south=2", "--volume", 2)
    assert read_sorted_column(mixed_dir, "doc_id") == [0, 1, 1, 1, 1, 2]

    tokenizer_args = [
        "--tokenizer",
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json",
        "--end-id",
        2,
    ]
    sequences = read_sorted_column(
        run("sequences", "mixed", "packed", *tokenizer_args, "--length", 512),
        "ids",
        "sequence_id",
    )
    token_rows = read_token_files(
        spark, str(run("token-files", "mixed", "tokens", *tokenizer_args))
    ).collect()
    assert sum(map(len, sequences)) == sum(len(row.ids) for row in token_rows)
    assert max(map(len, sequences)) <= 4 * 512


def test_models_are_saved_and_applied(run):
    predictions_dir = run(
        "languages",
        "raw",
        "predicted",
        "--model",
        run("learn-languages", "raw", "centroids"),
    )
    assert read_sorted_column(predictions_dir, "lang_pred") == [
        "north",
        "south",
        "north",
        "north",
        "north",
    ]
    scores_dir = run(
        "scores", "raw", "scored", "--model", run("learn-scorer", "raw", "network")
    )
    assert read_sorted_column(scores_dir, "n_tokens") == [150] * 5


def test_ranks_nearest_neighbours(run, tmp_path):
    vectors = pa.table(
        {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [2.0, 1.0], [0.0, 3.0]]}
    )
    pq.write_table(vectors, tmp_path / "vectors")
    neighbours_dir = run(
        "neighbours", "vectors", "found", "--queries", tmp_path / "vectors", "-k", 1
    )
    assert read_sorted_column(neighbours_dir, "vec_id", "query_id") == [2, 3, 2]


def test_existing_output_is_not_overwritten(run):
    assert read_sorted_column(run("licenses", "raw", "found"), "labels") == [
        [],
        [],
        ["mit"],
        [],
        [],
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("licenses", "raw", "found")
