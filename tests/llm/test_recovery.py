"""Test that results are unchanged when Python tasks fail after producing output and Spark retries them."""

from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark import TaskContext

from forecourt.llm.near_dedup import find_near_copies
from forecourt.llm.queries import training_layout
from forecourt.llm.substring_dedup import remove_duplicate_substrings
from forecourt.llm.token_files import read_token_files, write_token_files
from forecourt.llm.tokens import Vocabulary
from forecourt.sources.scratch import new_scratch_path
from tests.llm.corpora import make_corpus, replace_random_words, generate_text
from tests.support import to_multiset


@contextmanager
def first_attempts_lost(frame_type, graveyard):
    """Fail each mapInArrow task's first attempt after it yields all rows, leaving a marker in `graveyard`."""
    map_in_arrow = frame_type.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (graveyard / uuid4().hex).touch()
                raise RuntimeError("a loss made up for the test")

        return map_in_arrow(df, fail_first_attempt, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frame_type, "mapInArrow", flaky_map_in_arrow)
        yield


def through_token_files(docs):
    path = new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(
        docs, Vocabulary.load("byte_bpe_50k.json", end_id=2), path, shards=2
    )
    return read_token_files(docs.sparkSession, path)


def without_repeats(docs):
    return remove_duplicate_substrings(docs, 100).drop("spans")


@pytest.mark.parametrize(
    "job", [through_token_files, training_layout, find_near_copies, without_repeats]
)
def test_task_retries_are_idempotent(spark, tmp_path, job):
    texts = [generate_text(seed, 150) for seed in range(12)]
    docs = make_corpus(
        spark, enumerate([*texts, texts[0], replace_random_words(texts[1], 1, 2), None])
    )
    with first_attempts_lost(type(docs), tmp_path):
        recovered = to_multiset(job(docs))
    assert any(tmp_path.iterdir())
    assert recovered == to_multiset(job(docs))
