"""Score documents by masked pseudo-log-likelihood (Salazar et al., "Masked Language Model Scoring").

Each token is masked in turn and predicted from its left and right context, and the log-probabilities
are summed:

    P(token | context) = P(class | context) * count(token) / count(class)

A window network predicts the first factor. The most frequent tokens each have their own class, and the
rest are grouped by two-byte suffix. The second factor comes from exact token counts over the corpus.
The count table grows with the corpus, so only its most frequent entries are broadcast, and the rest are
looked up with a join.

A token is a run of ASCII punctuation or a run of other non-whitespace characters, with A to Z lower-cased.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.columns import doc_id, text_bytes
from forecourt.llm.model_files import read_arrays, write_arrays
from forecourt.llm.tasks import (
    Batches,
    lengths_to_offsets,
    map_batches,
    iter_text_blocks,
)
from forecourt.llm.window_network import NetworkConfig, Trainer, WindowNetwork
from forecourt.llm.words import WordOffsets, build_byte_classes
from forecourt.sources.files import literal_path
from forecourt.sources.scratch import coalesce_to_cores, materialize

_BYTE_CLASSES = build_byte_classes(string.punctuation)
_NUM_SUFFIXES = 1 << 16
# Number of input symbols and output classes reserved for individual tokens and for suffixes.
_TOKEN_SYMBOLS, _ENDING_SYMBOLS = 2048, 512
_TOKEN_CLASSES, _ENDING_CLASSES = 48, 48
_BOUNDARY_SYMBOL = _TOKEN_SYMBOLS + _ENDING_SYMBOLS
_SMOOTHING_COUNT = 0.5

_BLOCKS_PER_PARTIAL_COUNT = 16
_TRAINING_BATCH, _SCORING_BATCH = 512, 1024
# Fixed-point arithmetic makes sums independent of aggregation order.
_EXACT_DECIMAL_TYPE = "decimal(28, 8)"


@dataclass(frozen=True)
class Lexicon:
    """The top tokens by descending frequency, plus the lookup tables used to encode and score any token."""

    tokens: pd.Index
    log_counts: np.ndarray
    ending_ranks: np.ndarray
    class_counts: np.ndarray

    def read(self, texts: pa.Array, radius: int) -> TokenizedBlock:
        tokens, offsets = tokenize(texts)
        ranks = self.tokens.get_indexer(tokens)
        suffix_ranks = self.ending_ranks.take(tokens % _NUM_SUFFIXES)
        # Pad with boundary symbols so that context windows never span two texts.
        positions = np.arange(len(tokens)) + np.repeat(
            np.arange(1, len(offsets)) * radius, np.diff(offsets)
        )
        symbols = np.full(len(tokens) + len(offsets) * radius, _BOUNDARY_SYMBOL)
        symbols[positions] = _encode_ranks(
            ranks, suffix_ranks, _TOKEN_SYMBOLS, _ENDING_SYMBOLS
        )
        classes = _encode_ranks(ranks, suffix_ranks, _TOKEN_CLASSES, _ENDING_CLASSES)
        return TokenizedBlock(
            tokens,
            offsets,
            ranks,
            classes,
            symbols,
            positions,
            np.r_[-radius:0, 1 : radius + 1],
        )


@dataclass(frozen=True)
class TokenizedBlock:
    """A block of tokenized texts. ``ranks`` is -1 for tokens that are not in the lexicon."""

    tokens: np.ndarray
    bounds: np.ndarray
    ranks: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray
    places: np.ndarray
    sides: np.ndarray

    def masked(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the context windows and target classes for the tokens at ``indices``."""
        return (
            self.symbols.take(self.places[indices, None] + self.sides),
            self.classes[indices],
        )


@dataclass(frozen=True)
class MaskedModel:
    """A fitted masked language model. ``rare_counts`` holds the ``count`` of each ``token`` not in the lexicon."""

    lexicon: Broadcast[Lexicon]
    rare_counts: DataFrame
    network: WindowNetwork

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model without collecting the rare counts. ``path`` must not already contain a model."""
        self.rare_counts.write.parquet(f"{path}/rare_counts")
        config = astuple(self.network.shape)
        parameters = self.network.parameters
        write_arrays(
            spark, path, shape=config, parameters=parameters, **vars(self.lexicon.value)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MaskedModel:
        arrays = dict(read_arrays(spark, path))
        network = WindowNetwork(
            NetworkConfig(*arrays.pop("shape").tolist()), arrays.pop("parameters")
        )
        lexicon = Lexicon(pd.Index(arrays.pop("tokens")), **arrays)
        rare_counts_df = spark.read.parquet(literal_path(f"{path}/rare_counts"))
        return cls(spark.sparkContext.broadcast(lexicon), rare_counts_df, network)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token IDs and text boundary offsets. Each ID is a 48-bit hash followed by a two-byte suffix."""
    words = WordOffsets.of(texts, _BYTE_CLASSES)
    data = np.frombuffer(words.data, np.uint8)
    tokens = words.hashes().view("<i8")
    token_bytes = tokens.view(np.uint8).reshape(-1, 8)
    token_bytes[:, 0] = data.take(words.ends - 1)
    token_bytes[:, 1] = data.take(np.maximum(words.ends - 2, words.starts))
    return tokens, words.bounds


def fit_masked_model(
    docs: DataFrame,
    *,
    radius: int = 2,
    epochs: int = 1,
    merges: int = 4,
    masked_share: float = 0.15,
    learning_rate: float = 0.05,
    lexicon_size: int = 1 << 19,
    seed: int = 0,
) -> MaskedModel:
    """Count the tokens in ``text`` and train the network for ``epochs`` full passes over the corpus.

    As usual for masked models, a random ``masked_share`` of the tokens are the training targets.
    Each core trains its own replica, and the replicas are averaged ``merges`` times per epoch. Up to
    ``lexicon_size`` counts are broadcast. Null texts are treated as empty, and a corpus without tokens
    produces an untrained model. Results are reproducible given the same partitioning and number of cores.
    """
    texts_df = docs.select(text_bytes())
    counts_df = _count_tokens(texts_df)
    is_frequent = F.col("count") > _find_frequency_cutoff(counts_df, lexicon_size)
    lexicon = _build_lexicon(counts_df, counts_df.where(is_frequent))
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    config = NetworkConfig(
        _BOUNDARY_SYMBOL + 1, _TOKEN_CLASSES + _ENDING_CLASSES, radius
    )
    network = WindowNetwork.untrained(
        config, lexicon.class_counts / lexicon.class_counts.sum(), seed
    )
    for iteration in range(epochs * merges):
        shard_df = texts_df.where(
            F.pmod(F.xxhash64("text"), F.lit(merges)) == iteration % merges
        )
        rate = learning_rate / math.sqrt(1 + iteration)
        network = _train(
            coalesce_to_cores(shard_df),
            broadcast_lexicon,
            network,
            masked_share,
            rate,
            (seed, iteration),
        )
    return MaskedModel(broadcast_lexicon, counts_df.where(~is_frequent), network)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity`` for each input row.

    ``log_likelihood`` sums the natural log-probabilities of all tokens in the text. ``perplexity`` is
    ``exp(-log_likelihood / n_tokens)``; lower values mean the text is more similar to the training corpus.
    Unseen tokens get a pseudocount of 0.5. Null texts and texts without tokens have a log-likelihood of 0
    and a null perplexity. Null and duplicate IDs are passed through, other columns are ignored, and empty
    input produces empty output.
    """
    broadcast_lexicon = model.lexicon
    network = model.network

    def score_batches(batches: Batches) -> Iterator[list]:
        lexicon = broadcast_lexicon.value
        for block in iter_text_blocks(batches):
            encoded = lexicon.read(block["text"], network.shape.radius)
            log_probs = lexicon.log_counts.take(encoded.ranks)
            log_probs -= np.log(lexicon.class_counts).take(encoded.classes)
            for start in range(0, len(log_probs), _SCORING_BATCH):
                batch_slice = slice(start, start + _SCORING_BATCH)
                log_probs[batch_slice] += network.log_probabilities(
                    *encoded.masked(batch_slice)
                )
            doc_lengths = np.diff(encoded.bounds)
            doc_scores = np.bincount(
                np.repeat(np.arange(len(block)), doc_lengths), log_probs, len(block)
            )
            is_rare = encoded.ranks < 0
            rare_tokens = pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[encoded.bounds], encoded.tokens[is_rare]
            )
            yield [block["doc_id"], doc_lengths, doc_scores, rare_tokens]

    schema = "doc_id long, n_tokens long, term double, rare array<long>"
    predictions_df = map_batches(
        docs.select(doc_id(), text_bytes()), score_batches, schema
    )
    partial_scores_df = materialize(
        predictions_df.withColumn("row", F.monotonically_increasing_id())
    )
    rare_terms_df = (
        partial_scores_df.select("row", F.explode("rare").alias("token"))
        .join(model.rare_counts, "token", "left")
        .select(
            "row", F.log(F.coalesce("count", F.lit(_SMOOTHING_COUNT))).alias("term")
        )
    )
    log_likelihood = (
        F.sum(F.col("term").cast(_EXACT_DECIMAL_TYPE))
        .cast("double")
        .alias("log_likelihood")
    )
    return (
        partial_scores_df.drop("rare")
        .unionByName(rare_terms_df, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            log_likelihood,
        )
        .withColumn("perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens")))
        .drop("row")
    )


def _encode_ranks(
    ranks: np.ndarray, suffix_ranks: np.ndarray, num_tokens: int, num_suffixes: int
) -> np.ndarray:
    """Encode the top ``num_tokens`` tokens by rank and the rest by suffix. Rare suffixes share the last code."""
    return np.where(
        (ranks >= 0) & (ranks < num_tokens),
        ranks,
        num_tokens + np.minimum(suffix_ranks, num_suffixes - 1),
    )


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    def compute_partial_counts(batches: Batches) -> Iterator[tuple]:
        token_arrays = (
            tokenize(block["text"])[0] for block in iter_text_blocks(batches)
        )
        for chunk in batched(token_arrays, _BLOCKS_PER_PARTIAL_COUNT):
            yield np.unique(np.concatenate(chunk), return_counts=True)

    partial_counts_df = map_batches(
        texts_df, compute_partial_counts, "token long, count long"
    )
    return materialize(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )


def _find_frequency_cutoff(counts_df: DataFrame, capacity: int) -> int:
    """Return a count that at most ``capacity`` tokens exceed, using a log-scale histogram of under 1,024 bins."""
    bins = (
        counts_df.groupBy(F.floor(16 * F.log2("count")))
        .agg(F.max("count"), F.count("*"))
        .collect()
    )
    for _, max_count, num_tokens in sorted(bins, reverse=True):
        if (capacity := capacity - num_tokens) < 0:
            return max_count
    return 0


def _build_lexicon(counts_df: DataFrame, frequent_df: DataFrame) -> Lexicon:
    top_tokens = frequent_df.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    tokens, token_counts = (column.to_numpy() for column in top_tokens.columns)
    suffix_totals = (
        counts_df.groupBy(F.pmod("token", F.lit(_NUM_SUFFIXES))).sum("count").toArrow()
    )
    suffix_counts = np.zeros(_NUM_SUFFIXES)
    suffix_counts[suffix_totals[0].to_numpy()] = suffix_totals[1].to_numpy()
    token_class_counts = token_counts[:_TOKEN_CLASSES]
    np.subtract.at(
        suffix_counts, tokens[:_TOKEN_CLASSES] % _NUM_SUFFIXES, token_class_counts
    )

    suffix_ranks = np.argsort(np.argsort(-suffix_counts, kind="stable"))
    class_counts = np.bincount(
        _TOKEN_CLASSES + np.minimum(suffix_ranks, _ENDING_CLASSES - 1), suffix_counts
    )
    class_counts[: len(token_class_counts)] = token_class_counts
    # The last entry is a placeholder for rare tokens (rank -1), whose counts are joined in later.
    log_counts = np.append(np.log(token_counts), 0)
    return Lexicon(
        pd.Index(tokens), log_counts, suffix_ranks, class_counts + _SMOOTHING_COUNT
    )


def _train(
    texts_df: DataFrame,
    broadcast_lexicon: Broadcast[Lexicon],
    network: WindowNetwork,
    masked_share: float,
    learning_rate: float,
    seed: tuple[int, ...],
) -> WindowNetwork:
    """Train one replica per partition and average their parameters, weighted by example count."""

    def train_partition(batches: Batches) -> Iterator[list]:
        trainer = Trainer(network, learning_rate)
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for block in iter_text_blocks(batches):
            encoded = broadcast_lexicon.value.read(block["text"], network.shape.radius)
            num_tokens = len(encoded.tokens)
            targets = rng.choice(
                num_tokens, math.ceil(masked_share * num_tokens), replace=False
            )
            for start in range(0, len(targets), _TRAINING_BATCH):
                trainer.step(*encoded.masked(targets[start : start + _TRAINING_BATCH]))
        if trainer.examples:
            values = trainer.network.parameters
            yield [
                np.arange(len(values)),
                values,
                np.full(len(values), trainer.examples),
            ]

    replicas_df = map_batches(
        texts_df, train_partition, "parameter long, value double, examples long"
    )
    weighted_value = (F.col("value") * F.col("examples")).cast(_EXACT_DECIMAL_TYPE)
    means = (
        replicas_df.groupBy("parameter")
        .agg(F.sum(weighted_value).cast("double") / F.sum("examples"))
        .toArrow()
    )
    parameters = network.parameters.copy()
    parameters[means[0].to_numpy()] = means[1].to_numpy()
    return WindowNetwork(network.shape, parameters)
