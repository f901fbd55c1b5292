"""Test token encoding and round trips through binary token files."""

import json
import zlib
from dataclasses import replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries, tokens
from forecourt.llm.token_files import open_shard, read_token_files, write_token_files
from forecourt.llm.tokens import Encoder, Vocabulary
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    reference_token_ids,
    generate_text,
)
from tests.support import to_multiset, read_export

FRAGMENTS = [
    *"ab'ée\u0301İΣ×7,.!<| \t\n\r\u00a0\u2003\u0085字🏠\x00",
    *("'s", "'ll", "The", "  ", "<|endoftext|>", "<|startoftext|>"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json", end_id=2)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("as_text", [False, True])
def test_splitting_texts_preserves_token_ids(name, as_text):
    vocab = Vocabulary.load(name, 0, special_tokens_as_text=as_text)
    encoder = Encoder(vocab.definition, as_text)

    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        assert encode_to_lists(encoder, texts) == [
            reference_token_ids(vocab, text)[:-1] for text in texts
        ]

    assert_matches_reference()


def test_texts_are_not_split_when_tokenizer_adds_prefix_space(vocabulary):
    definition = json.loads(vocabulary.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    prefix_vocab = replace(vocabulary, definition=json.dumps(definition))
    assert encode_to_lists(Encoder(prefix_vocab.definition), ["one,two"]) == [
        reference_token_ids(prefix_vocab, "one,two")[:-1]
    ]


def test_cache_eviction_preserves_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2000)
    encoder = Encoder(vocabulary.definition)
    for text in (generate_text(seed, 200) for seed in range(8)):
        assert encode_to_lists(encoder, [text]) == [
            reference_token_ids(vocabulary, text)[:-1]
        ]


@pytest.mark.parametrize(("end_id", "id_bytes"), [(2, 2), (70_000, 4)])
def test_edge_case_rows_round_trip_through_files(
    spark, tmp_path, vocabulary, end_id, id_bytes
):
    vocabulary, output_dir = (
        replace(vocabulary, end_id=end_id),
        tmp_path / "odd [name] %20",
    )
    write_token_files(
        make_corpus(spark, edge_case_rows()), vocabulary, str(output_dir), shards=3
    )
    (output_dir / "shard-000000-lost.tokens").write_bytes(
        b"what a failed attempt left behind"
    )

    rows = sorted(edge_case_rows(), key=lambda row: (row[0] is None, row[0], row[1]))
    expected = [reference_token_ids(vocabulary, text) for _, text in rows]
    offsets = accumulate(map(len, expected), initial=0)
    assert to_multiset(read_token_files(spark, str(output_dir))) == to_multiset(
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), ids, offset in zip(rows, expected, offsets, strict=False)
    )

    shards = pq.read_table(output_dir / "manifest").sort_by("shard").to_pylist()
    shard_tokens = [
        np.memmap(output_dir / f"{shard['name']}.tokens", f"<u{id_bytes}", "r")
        for shard in shards
    ]
    assert len(shards) == 3
    assert np.concatenate(shard_tokens).tolist() == [
        token for ids in expected for token in ids
    ]
    assert (
        open_shard(str(output_dir / shards[0]["name"]), id_bytes)[1][-1]
        == shards[1]["base"]
    )


def test_empty_corpus_can_be_read_but_not_overwritten(spark, tmp_path, vocabulary):
    write_token_files(make_corpus(spark, []), vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(make_corpus(spark, [(1, "a")]), vocabulary, str(tmp_path))


def test_query_indexes_every_document(spark, sample_dir, vocabulary):
    expected, offset = [], 0
    for doc in sorted(
        read_export(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array(reference_token_ids(vocabulary, doc["text"]), "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_multiset(queries.token_file_index(spark, sample_dir)) == to_multiset(
        expected
    )
