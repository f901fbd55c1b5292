"""Detect declared licences from notice phrases and SPDX identifier tags.

An Aho-Corasick automaton matches all phrases and tags in a single pass over each text. Spark then
derives labels and a score from the findings. No shuffle is required.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping
from itertools import islice

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.columns import doc_id, text_bytes
from forecourt.llm.license_expressions import evaluate_postfix, to_postfix
from forecourt.llm.tasks import map_rows

# Maps the lower-case names of the four most common licences to their labels.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Additional names, plus the opening words of licences that are quoted rather than named.
NOTICES = COMMON_NOTICES | {
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "attribution sharealike": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "attribution noderivatives": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "unlicense",
    "all rights reserved": "proprietary",
}
# How freely a text under each label may be reused, from 0 to 1. Identifiers map to labels by longest
# prefix match, falling back to "other".
PERMISSIVENESS = {
    "cc0": 1.0,
    "unlicense": 1.0,
    "0bsd": 1.0,
    "mit": 0.9,
    "bsd": 0.9,
    "isc": 0.9,
    "zlib": 0.9,
    "apache": 0.9,
    "cc-by": 0.8,
    "mpl": 0.6,
    "epl": 0.6,
    "lgpl": 0.6,
    "cc-by-sa": 0.4,
    "gpl": 0.4,
    "agpl": 0.3,
    "other": 0.25,
    "cc-by-nd": 0.2,
    "cc-by-nc": 0.1,
    "proprietary": 0.0,
}
UNDECLARED_PERMISSIVENESS = 0.5

_SPDX_TAG = "spdx license identifier"
_SPDX_TAG_VALUE = re.compile(rb"""[ \t:="']*([^\r\n]*)""")
_WORD = re.compile(rb"[^ ]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_FINDING_SCHEMA = (
    "struct<word: long, phrase: string, label: string, expression_freedom: double>"
)


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    permissiveness: Mapping[str, float] = PERMISSIVENESS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``findings``, ``labels`` and ``score`` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Each
    finding has a zero-based start index (``word``), a ``phrase`` and a ``label``. SPDX tag findings also
    have ``expression_freedom``, the permissiveness of the tag's expression. Overlapping findings are kept.

    ``score`` is the permissiveness of the most restrictive declaration. An SPDX expression overrides
    notices for the licences it references, and ``proprietary`` applies only if nothing else is declared.
    Texts with no declaration, including null and empty texts, score 0.5. Null and duplicate IDs are passed
    through, other columns are ignored, and empty input produces empty output.
    """

    def scan_rows(rows: Iterator) -> Iterator[tuple]:
        scanner = _LicenseScanner(notices, permissiveness)
        return ((row.doc_id, *scanner.scan(row.text)) for row in rows)

    texts_df = docs.select(doc_id(), text_bytes())
    findings_df = map_rows(
        texts_df,
        scan_rows,
        f"doc_id long, n_words long, findings array<{_FINDING_SCHEMA}>",
    )
    return findings_df.withColumns(
        {
            "labels": distinct_labels(F.col("findings")),
            "score": _permissiveness_score(permissiveness),
        }
    )


def distinct_labels(findings: Column) -> Column:
    return F.array_sort(F.array_distinct(findings["label"]))


def _permissiveness_score(permissiveness: Mapping[str, float]) -> Column:
    score_map = F.map_from_arrays(
        F.lit(list(permissiveness)), F.lit([float(x) for x in permissiveness.values()])
    )

    def score_labels(labels: Column) -> Column:
        return F.transform(
            labels, lambda label: F.coalesce(score_map[label], score_map["other"])
        )

    spdx_findings = F.filter(
        "findings", lambda finding: finding["expression_freedom"].isNotNull()
    )
    notice_labels = F.array_except("findings.label", spdx_findings["label"])
    scores = F.concat(
        spdx_findings["expression_freedom"],
        score_labels(F.array_remove(notice_labels, "proprietary")),
    )
    return F.coalesce(
        F.array_min(scores),
        F.array_min(score_labels(notice_labels)),
        F.lit(UNDECLARED_PERMISSIVENESS),
    )


class _LicenseScanner:
    def __init__(self, notices: Mapping[str, str], permissiveness: Mapping[str, float]):
        self._notices = notices
        self._freedom = permissiveness
        label_pattern = "|".join(
            map(re.escape, sorted(permissiveness, key=len, reverse=True))
        )
        self._family = re.compile(f"(?:{label_pattern})(?=v?[0-9]|[^a-z]|$)")
        self._automaton = ahocorasick.Automaton()
        for phrase in (*notices, _SPDX_TAG):
            padded_phrase = _pad_with_spaces(
                phrase.encode().translate(_NORMALIZATION_TABLE).split()
            )
            self._automaton.add_word(
                padded_phrase, (phrase, padded_phrase.count(" ") - 1)
            )
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the findings sorted by position."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        padded_text = _pad_with_spaces(words)
        findings, tag_spans = [], []
        previous_end = word_count = 0
        for end, (phrase, phrase_length) in self._automaton.iter(padded_text):
            word_count += padded_text.count(" ", previous_end, end)
            previous_end = end
            if phrase == _SPDX_TAG:
                tag_spans.append((word_count - phrase_length, word_count))
            else:
                findings.append(
                    (word_count - phrase_length, phrase, self._notices[phrase], None)
                )
        findings += self._read_tags(text, normalized, tag_spans)
        return len(words), sorted(findings)

    def _read_tags(
        self, text: bytes, normalized: bytes, tag_spans: list[tuple[int, int]]
    ) -> Iterator[tuple]:
        """Evaluate the expression after each SPDX tag, up to the end of the line or the next tag."""
        word_matches = _WORD.finditer(normalized)
        words_consumed = 0
        tag_ends = []
        for _, end_word in tag_spans:
            tag_ends.append(
                next(islice(word_matches, end_word - words_consumed - 1, None)).end()
            )
            words_consumed = end_word
        for (start_word, _), start, limit in zip(
            tag_spans, tag_ends, [*tag_ends[1:], len(text)], strict=False
        ):
            if postfix := to_postfix(
                _SPDX_TAG_VALUE.match(text, start, limit)[1].decode("ascii", "replace")
            ):
                score, names = evaluate_postfix(
                    postfix, lambda name: self._freedom[self._label(name)]
                )
                yield from (
                    (start_word, _SPDX_TAG, label, score)
                    for label in set(map(self._label, names))
                )

    def _label(self, identifier: str) -> str:
        return match[0] if (match := self._family.match(identifier)) else "other"


def _pad_with_spaces(words: list[bytes]) -> str:
    """Join words with single spaces and pad both ends, so that matches fall on word boundaries."""
    return f" {b' '.join(words).decode('latin-1')} "
