"""Tests for masked language model scoring on held-out texts in a synthetic language with fixed word order."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import queries
from forecourt.llm.masked_lm import (
    MaskedModel,
    fit_masked_model,
    score_documents,
    tokenize,
)
from forecourt.llm.window_network import NetworkConfig, WindowNetwork
from tests.llm.corpora import make_corpus, edge_case_rows
from tests.support import to_multiset, read_export

NOUNS = [f"{stem}{n}on" for n, stem in enumerate(["kar", "mur", "til"] * 30)]
VERBS = [f"{stem}{n}ed" for n, stem in enumerate(["ven", "dag"] * 20)]


def generate_sentences(seed, count=20):
    rng = random.Random(seed)
    slots = [["the"], NOUNS, VERBS, ["a"], NOUNS, ["."]]
    return " ".join(map(rng.choice, slots * count))


def shuffled(text):
    words = text.split()
    return " ".join(random.Random(0).sample(words, len(words)))


def tokenize_text(text):
    return re.findall(
        rb"[!-/:-@\[-`{-~]+|[^\s!-/:-@\[-`{-~]+", (text or "").encode().lower()
    )


@pytest.fixture(scope="module")
def training(spark):
    return make_corpus(spark, [(n, generate_sentences(n)) for n in range(300)])


@pytest.fixture(scope="module")
def model(training):
    return fit_masked_model(training, masked_share=1.0, merges=2, lexicon_size=60)


def score_texts(spark, model, texts):
    return sorted(
        score_documents(make_corpus(spark, enumerate(texts)), model).collect()
    )


def test_gradient_matches_finite_differences():
    config = NetworkConfig(symbols=5, classes=4, radius=1, width=3, hidden=4)
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=sum(map(math.prod, config.layers())))
    examples = rng.integers(0, 5, (9, 2)), rng.integers(0, 4, 9)

    def compute_loss(delta):
        return (
            -WindowNetwork(config, parameters + delta)
            .log_probabilities(*examples)
            .mean()
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert WindowNetwork(config, parameters).gradient(*examples) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_perplexity_is_near_true_value_for_held_out_texts_and_high_when_shuffled(
    spark, model
):
    texts = [generate_sentences(seed) for seed in range(1000, 1010)]
    perplexities = [
        row.perplexity
        for row in score_texts(spark, model, [*texts, *map(shuffled, texts)])
    ]
    true_perplexity = (len(NOUNS) ** 2 * len(VERBS)) ** (1 / 6)
    assert (
        true_perplexity * 0.95
        < min(perplexities[:10])
        <= max(perplexities[:10])
        < true_perplexity * 1.3
    )
    assert min(perplexities[10:]) > 4 * true_perplexity


def test_score_sums_normalized_log_probabilities_of_masked_tokens(spark, model):
    counts = Counter(
        word for seed in range(300) for word in generate_sentences(seed).split()
    )
    lexicon = model.lexicon.value
    words = generate_sentences(2000, 2).split()
    expected_score = 0.0
    for position, word in enumerate(words):
        variants = [
            " ".join([*words[:position], candidate, *words[position + 1 :]])
            for candidate in counts
        ]
        batch = lexicon.read(pa.array(variants), model.network.shape.radius)
        windows, classes = batch.masked(batch.bounds[:-1] + position)
        assert (windows == windows[0]).all()
        probabilities = np.exp(model.network.log_probabilities(windows, classes))
        probabilities = (
            probabilities * list(counts.values()) / lexicon.class_counts[classes]
        )
        assert probabilities.sum() == pytest.approx(1, abs=0.01)
        expected_score += math.log(probabilities[list(counts).index(word)])
    assert model.rare_counts.count() >= len(counts) - 60
    assert score_texts(spark, model, [" ".join(words)])[
        0
    ].log_likelihood == pytest.approx(expected_score, rel=1e-5)


def test_fits_and_scores_edge_case_rows(spark, as_if_large):
    docs_df = make_corpus(spark, edge_case_rows())
    scores = score_documents(
        docs_df, fit_masked_model(docs_df, merges=1, lexicon_size=500)
    ).collect()
    assert to_multiset(row[:2] for row in scores) == to_multiset(
        (doc_id, len(tokenize_text(text))) for doc_id, text in edge_case_rows()
    )
    assert all(row[2:] == (0, None) for row in scores if not row.n_tokens)
    assert all(-math.inf < row.log_likelihood < 0 for row in scores if row.n_tokens)


def test_token_ids_match_iff_tokens_match():
    text = "The the, THE!! é É a a\0 " + "x" * 30 + "ab " + "y" * 30 + "ab"
    ids = tokenize(pa.array([text]))[0].tolist()
    assert list(map(ids.index, ids)) == list(
        map(tokenize_text(text).index, tokenize_text(text))
    )


def test_training_is_deterministic(training, model):
    retrained_model = fit_masked_model(
        training, masked_share=1.0, merges=2, lexicon_size=60
    )
    assert np.array_equal(retrained_model.network.parameters, model.network.parameters)


def test_model_fitted_on_empty_corpus_can_score(spark):
    empty_model = fit_masked_model(make_corpus(spark, []), merges=1)
    assert score_texts(spark, empty_model, []) == []
    assert (
        -math.inf
        < score_texts(spark, empty_model, ["unseen words"])[0].log_likelihood
        < 0
    )


def test_query_outperforms_unigram_baseline(spark, larger_sample_dir):
    docs = read_export(larger_sample_dir, "documents")
    counts = np.array(
        list(
            Counter(
                token for doc in docs for token in tokenize_text(doc["text"])
            ).values()
        )
    )
    scores = queries.pseudo_likelihoods(spark, larger_sample_dir).collect()
    assert (len(scores), sum(row.n_tokens for row in scores)) == (
        len(docs),
        counts.sum(),
    )
    gain = sum(row.log_likelihood for row in scores) - counts @ np.log(
        counts / counts.sum()
    )
    assert gain / counts.sum() > 0.3


def test_saved_model_round_trips(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    texts = [
        generate_sentences(1000),
        shuffled(generate_sentences(1001)),
        "unseen words",
        None,
    ]
    assert score_texts(
        spark, MaskedModel.load(spark, str(tmp_path)), texts
    ) == score_texts(spark, model, texts)
