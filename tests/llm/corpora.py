"""Small test corpora. All texts and languages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm.tokens import Vocabulary
from forecourt.sources.scratch import create_small_dataframe

SYLLABLES = {
    "north": "ka ri sto ven mur til dag os bry hel".split(),
    "south": "la mi cho zu pe ña bo que ji fa".split(),
    "east": "жу ра ни по ск ве до ты ли ма".split(),
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row doc key size pos col kept rank text_sha256 sequence_id _word _bits _slice _range a.b".split()


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    return create_small_dataframe(spark, list(rows), schema).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, blanks, a very long text, a duplicate row and a duplicate ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, generate_text(4, 200_000)),
        (5, generate_text(5, 90)),
        (5, generate_text(5, 90)),
        (6, generate_text(6, 90)),
        (6, generate_text(7, 90)),
        (None, generate_text(8, 90)),
        (-(2**63), "É\u00a0\x00 🏠 <|endoftext|> x"),
    ]


@cache
def _tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = vocabulary.special_tokens_as_text
    return tokenizer


def reference_token_ids(vocabulary: Vocabulary, text: str | None) -> list[int]:
    """Encode the whole text in one tokenizer call and append the EOS token ID."""
    return [
        *_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]
