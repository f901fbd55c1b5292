"""Prepare text corpora. Each command reads a Parquet table and writes its result to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from forecourt.llm.exact_dedup import drop_exact_duplicates
from forecourt.llm.language_id import (
    LanguageModel,
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.masked_lm import MaskedModel, fit_masked_model, score_documents
from forecourt.llm.mixing import named_weights, plan_mix
from forecourt.llm.near_dedup import drop_near_duplicates
from forecourt.llm.neighbours import find_nearest_neighbours
from forecourt.llm.packing import assemble_sequences, pack_pieces, split_into_pieces
from forecourt.llm.resemblance import Resemblance
from forecourt.llm.substring_dedup import deduplicate_text_column
from forecourt.llm.token_files import write_token_files
from forecourt.llm.tokens import Vocabulary
from forecourt.session import build_session
from forecourt.sources.scratch import temporary_scratch

# Returns the table to write, or None if it has written files of its own.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def learn_languages(docs: DataFrame, args: Namespace) -> None:
    """Fit a language model on the documents that have a lang, and store it."""
    fit_language_model(docs, centroids=args.centroids).save(
        docs.sparkSession, args.output
    )


def languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Name each document's language with a stored model, or keep only those in a language that it knows."""
    apply = drop_rejected if args.keep_known else identify_languages
    return apply(docs, LanguageModel.load(docs.sparkSession, args.model))


def learn_scorer(docs: DataFrame, args: Namespace) -> None:
    """Train a masked model on the documents, and store it."""
    fit_masked_model(docs, epochs=args.epochs).save(docs.sparkSession, args.output)


def scores(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score how much each document resembles those that a stored masked model was trained on."""
    return score_documents(docs, MaskedModel.load(docs.sparkSession, args.model))


def licenses(docs: DataFrame, args: Namespace) -> DataFrame:
    """List the licences that each document declares."""
    return scan_licenses(docs)


def dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one of all documents that are equal apart from white space."""
    return drop_exact_duplicates(docs)


def dedup_near(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, Resemblance(args.shingle_words, args.percent))


def dedup_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Cut long passages out of the documents wherever they occur again."""
    return deduplicate_text_column(docs, args.min_bytes)


def mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    weighting = named_weights(dict(args.weight), args.default_weight)
    return plan_mix(
        docs, weighting, volume=args.volume, max_epochs=args.max_epochs
    ).documents()


def sequences(docs: DataFrame, args: Namespace) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return assemble_sequences(
        pack_pieces(
            split_into_pieces(docs, _load_vocabulary(args), args.length), args.length
        )
    )


def token_files(docs: DataFrame, args: Namespace) -> None:
    """Encode the documents into flat binary files."""
    write_token_files(docs, _load_vocabulary(args), args.output, shards=args.shards)


def neighbours(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Find the embeddings of largest inner product with each query."""
    return find_nearest_neighbours(
        vectors.sparkSession.read.parquet(args.queries), vectors, args.k
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m forecourt.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> Callable:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        options.add_argument("input", help="a Parquet table")
        options.add_argument("output", help="a folder that does not exist yet")
        return options.add_argument

    def add_encoding(command: Command) -> Callable:
        option = add(command)
        option(
            "--tokenizer",
            type=Path,
            required=True,
            help="a JSON file of the tokenizers library",
        )
        option(
            "--end-id", type=int, required=True, help="the id that ends every document"
        )
        return option

    add(learn_languages)(
        "--centroids", type=int, default=4, help="the most per language"
    )
    option = add(languages)
    option("--model", required=True, help="the output of learn-languages")
    option(
        "--keep-known",
        action="store_true",
        help="write the accepted documents instead of predictions",
    )
    add(learn_scorer)("--epochs", type=int, default=1)
    add(scores)("--model", required=True, help="the output of learn-scorer")
    add(licenses)
    add(dedup)
    option = add(dedup_near)
    option("--shingle-words", type=int, default=5)
    option(
        "--percent",
        type=int,
        default=80,
        help="the least Jaccard similarity of near copies",
    )
    add(dedup_passages)(
        "--min-bytes", type=int, default=400, help="the shortest passage that is cut"
    )
    option = add(mix)
    option(
        "--weight",
        type=_source_weight,
        action="append",
        default=[],
        metavar="SOURCE=WEIGHT",
    )
    option(
        "--default-weight",
        type=float,
        default=1.0,
        help="of every source that is not named",
    )
    option(
        "--volume",
        type=float,
        default=1.0,
        help="the words of the mix, as a multiple of the input's",
    )
    option(
        "--max-epochs",
        type=float,
        default=4.0,
        help="how often a source may be read at most",
    )
    add_encoding(sequences)(
        "--length", type=int, default=2048, help="the most tokens in a sequence"
    )
    add_encoding(token_files)(
        "--shards", type=int, help="by default, as many as shuffle partitions"
    )
    option = add(neighbours)
    option(
        "--queries",
        required=True,
        help="a Parquet table of vec_id and embedding, like the input",
    )
    option("-k", type=int, default=20, help="neighbours per query")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    spark = build_session("forecourt-corpus")
    with temporary_scratch(spark):
        result = args.command(spark.read.parquet(args.input), args)
        if result is not None:
            result.write.parquet(args.output)


def _load_vocabulary(args: Namespace) -> Vocabulary:
    return Vocabulary.load(args.tokenizer.name, args.end_id, str(args.tokenizer.parent))


def _source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)
