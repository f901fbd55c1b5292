"""Test that token shards stay balanced when document IDs are duplicated or null."""

import pyarrow.parquet as pq

from forecourt.llm.token_files import write_token_files
from forecourt.llm.tokens import Vocabulary
from tests.llm.corpora import make_corpus, generate_text


def test_duplicate_and_null_ids_do_not_skew_shards(spark, tmp_path):
    docs = make_corpus(
        spark, [(7 if n % 2 else None, generate_text(n, 20)) for n in range(600)]
    )
    write_token_files(
        docs, Vocabulary.load("byte_bpe_50k.json", end_id=2), str(tmp_path), shards=6
    )
    shard_sizes = pq.read_table(tmp_path / "manifest")["n_docs"].to_pylist()
    assert sum(shard_sizes) == 600 and max(shard_sizes) < 150
