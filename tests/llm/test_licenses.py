"""Tests for license scanning, using synthetic notices and SPDX tags."""

import random
import re

import pytest

from forecourt.llm import queries
from forecourt.llm.license_expressions import evaluate_postfix, to_postfix
from forecourt.llm.licenses import COMMON_NOTICES, scan_licenses
from tests.llm.corpora import make_corpus, edge_case_rows
from tests.support import to_multiset, read_export


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_notice_summary(doc_id, text):
    words = tokenize_words(text)
    matches = [
        (start, label)
        for phrase, label in COMMON_NOTICES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize(
    ("line", "postfix"),
    [
        ("MIT", "mit"),
        ("A OR B AND C WITH D", "a b c d with and or"),
        ("A and B and C or D", "a b and c and d or"),
        ("((A OR B)) AND GPL-2.0+", "a b or gpl-2.0+ and"),
        ("Apache-2.0 OR MIT */ or else", "apache-2.0 mit or"),
        ("MIT-->", "mit"),
        ("MIT. And now some prose", "mit"),
        ("A OR B AND", "a b or"),
        ("A AND B OR (C", "a b and"),
        ("A) OR B", "a"),
        ("A WITH (B)", "a"),
        ("(A OR B", ""),
        ("OR A", ""),
        ("", ""),
    ],
)
def test_parses_longest_valid_expression_prefix(line, postfix):
    assert to_postfix(line) == postfix.split()


def test_random_expressions_match_python_eval():
    rng = random.Random(3)

    def generate_expression(depth):
        if not depth or rng.random() < 0.2:
            return rng.choice("01")
        inner = f"{generate_expression(depth - 1)} {rng.choice(['and', 'or'])} {generate_expression(depth - 1)}"
        return f"({inner})" if rng.random() < 0.4 else inner

    for text in (generate_expression(4) for _ in range(500)):
        assert evaluate_postfix(to_postfix(text), float)[0] == eval(text)


def test_deep_nesting_does_not_hit_recursion_limit():
    assert to_postfix("(" * 50_000 + "MIT" + ")" * 50_000) == ["mit"]


def test_labels_and_scores(spark):
    cases = {
        "Released under the MIT\nLicense. All rights reserved.": (
            "mit,proprietary",
            0.9,
        ),
        "All rights reserved.": ("proprietary", 0.0),
        "Licensed under CC BY-NC 4.0": ("cc-by,cc-by-nc", 0.1),
        "We submit licenses; acc byte": ("", 0.5),
        "// SPDX-License-Identifier: GPL-3.0-only OR MIT\nGNU General Public License": (
            "gpl,mit",
            0.9,
        ),
        "é /* SPDX-License-Identifier: (MIT OR CC0-1.0) AND LGPLv3 */": (
            "cc0,lgpl,mit",
            0.6,
        ),
        "SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0": ("gpl", 0.55),
        "SPDX-License-Identifier: MIT SPDX-License-Identifier: Mitre-1": (
            "mit,other",
            0.25,
        ),
        "SPDX-License-Identifier:\nMIT": ("", 0.5),
    }
    results = sorted(scan_licenses(make_corpus(spark, enumerate(cases))).collect())
    assert [(",".join(row.labels), round(row.score, 9)) for row in results] == list(
        cases.values()
    )
    matches = [(finding.word, finding.label) for finding in results[5].findings]
    assert matches == [(1, "cc0"), (1, "lgpl"), (1, "mit"), (6, "cc0")]


def test_query_counts_every_notice_match(spark, sample_dir, tmp_path):
    rng = random.Random(5)
    terms = [
        "CC",
        "by",
        "mit",
        "License",
        "apache",
        "gnu general",
        "PUBLIC",
        "é",
        "K",
        "cc\u00a0by",
    ]
    fragments = [
        term + separator for term in terms for separator in (" ", "-", "_\n", "")
    ]
    random_texts = ["".join(rng.choices(fragments, k=300)) for _ in range(20)]
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_export(sample_dir, "documents")
    ]
    rows += [
        *edge_case_rows(),
        *enumerate(random_texts, 1000),
        (2000, "cc by cc by mit license"),
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    results = queries.declared_licenses(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in results) == to_multiset(
        expected_notice_summary(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in results
    )
    assert all(0 <= row.score <= 1 for row in results)


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(make_corpus(spark, [])).isEmpty()
