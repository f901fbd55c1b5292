"""Mix data sources according to target weights, using only DataFrame operations.

Each source gets a word budget and is repeated for as many full epochs as the budget allows. A final
partial epoch takes documents in ID hash order until the budget is met exactly. The cutoff is found with
distributed prefix sums. The resulting plan has one row per source, so applying it does not shuffle any text.

Words are delimited by ASCII whitespace, and a null text has no words. Null is treated as a regular
source. Sources with no words or without a positive weight get no budget. Rows with the same source and
ID, including null, share a sampling key; if the cutoff falls on that key, each contributes the same
fraction of its words, rounded down. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.columns import wrap_rows_in_struct, doc_id, text_or_empty
from forecourt.llm.prefix_sums import with_exclusive_prefix_sum
from forecourt.operators.joins import lookup_join
from forecourt.operators.ordering import add_row_number
from forecourt.sources.scratch import materialize

# Takes one row per source, with ``source`` and ``source_size`` columns, and adds a ``weight`` column.
WeightingStrategy = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightingStrategy:
    """Return a strategy that looks up each source's weight by name."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources_df.withColumn(
            "weight", F.coalesce(*cases, F.lit(float(default)))
        )

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightingStrategy:
    """Return a strategy that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = add_row_number(
            sources_df, [], [F.asc_nulls_last("source")], "place"
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered_df.withColumn(
            "weight", F.lit([float(value) for value in weights])[weight_index]
        ).drop("place")

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing ``docs``.

    ``sources`` has one row per source with ``source_size``, ``weight``, ``target`` and the number of full
    ``epochs``. The partial epoch ends at sampling key ``cut_key``, after ``cut_words`` of that key's
    ``cut_size`` words.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return the number of words sampled from each document as ``taken``.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        size = F.col("size")
        partial_words = (
            F.when(_is_before_cutoff(), size)
            .when(_is_at_cutoff(), _share_at_cutoff(size))
            .otherwise(0)
        )
        sampled_words = (F.col("epochs") * size + partial_words).alias("taken")
        return self._planned(self.sizes).select(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def documents(
        self, recount: Mapping[str, Callable[[Column], Column]] | None = None
    ) -> DataFrame:
        """Return the mixed corpus with all columns, repeating each row once per epoch that includes it.

        The document at each source's cutoff is truncated in the final epoch. ``recount`` maps the names
        of text-derived columns to functions that recompute them from the truncated text.
        """
        text = F.col("row.text").cast("string")
        planned_df = self._planned(
            wrap_rows_in_struct(self.docs, _source(), _sampling_key(self.seed))
        ).withColumn(
            "last_words", F.when(_is_at_cutoff(), _share_at_cutoff(_word_count(text)))
        )
        in_partial_epoch = F.when(
            _is_before_cutoff() | (F.col("last_words") > 0), 1
        ).otherwise(0)
        copies = F.array_repeat(
            F.lit(0), (F.col("epochs") + in_partial_epoch).cast("int")
        )
        # The possessive quantifier keeps the regex engine from recursing once per word.
        truncated_text = F.regexp_substr(
            text, F.format_string(r"^(?:\s*+\S++){%d}+", "last_words")
        )
        is_truncated = (F.col("pos") == F.col("epochs")) & (F.col("last_words") > 0)
        output_row = F.col("row").withField(
            "text", F.when(is_truncated, truncated_text).otherwise(text)
        )
        for field in self.docs.schema:
            if recompute := (recount or {}).get(field.name):
                value = F.when(
                    is_truncated, recompute(truncated_text).cast(field.dataType)
                )
                output_row = output_row.withField(
                    field.name, value.otherwise(F.col("row")[field.name])
                )
        return (
            planned_df.select("*", F.posexplode(copies))
            .select(output_row.alias("row"))
            .select("row.*")
        )

    def _planned(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            self.sources,
            ["source"],
            "inner",
            nulls_match=True,
            skew_from=self.sizes,
        )


def plan_mix(
    docs: DataFrame,
    weighting: WeightingStrategy,
    *,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> MixPlan:
    """Allocate a budget of ``volume`` times the total word count across sources by weight.

    Each source is capped at ``max_epochs`` times its word count, and the excess is redistributed by weight.
    Reads ``doc_id``, ``text`` and ``source``. The same seed gives the same mix under any partitioning.
    """
    if volume < 0 or max_epochs <= 0:
        raise ValueError("volume must not be negative, and max_epochs must be positive")
    sizes_df = materialize(
        docs.select(
            doc_id(),
            _source(),
            _sampling_key(seed),
            _word_count(text_or_empty()).alias("size"),
        )
    )
    totals_df = materialize(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources_df = _with_targets(materialize(weighting(totals_df)), volume, max_epochs)

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    sources_df = sources_df.withColumns(
        {
            "epochs": F.call_function("div", budget, epoch_size),
            "rest": budget % epoch_size,
        }
    )
    plan_df = lookup_join(
        sources_df, _cuts(sizes_df, sources_df), ["source"], nulls_match=True
    ).drop("rest")
    return MixPlan(docs, sizes_df, materialize(plan_df), seed)


def _with_targets(sources_df: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count per source using water-filling.

    Increase the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    remaining_budget = 0.0
    uncapped_weight = 1.0
    previous_count = None
    while True:
        allocation = weight * remaining_budget / uncapped_weight
        is_uncapped = (weight > 0) & (allocation <= cap)
        total_words, count, weight_sum, capped_words = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, weight)),
            F.sum(F.when(allocation > cap, cap).otherwise(0.0)),
        ).first()
        if not count or (previous_count is not None and count >= previous_count):
            return sources_df.withColumn("target", F.least(allocation, cap))
        remaining_budget = volume * total_words - capped_words
        uncapped_weight = weight_sum
        previous_count = count


def _cuts(sizes_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Find the sampling key containing the first word over budget for each source with a partial epoch."""
    key_sizes_df = sizes_df.groupBy("source", "key").agg(
        F.sum("size").alias("cut_size")
    )
    offsets_df = with_exclusive_prefix_sum(
        key_sizes_df, "source", "key", F.col("cut_size"), "before"
    )
    remainders_df = sources_df.filter(F.col("rest") > 0).select("source", "rest")
    return (
        lookup_join(
            offsets_df,
            remainders_df,
            ["source"],
            "inner",
            nulls_match=True,
            skew_from=sizes_df,
        )
        .withColumn("cut_words", F.col("rest") - F.col("before"))
        .filter(F.col("cut_words").between(0, F.col("cut_size") - 1))
        .select("source", F.col("key").alias("cut_key"), "cut_words", "cut_size")
    )


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _sampling_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id()).alias("key")


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def _is_before_cutoff() -> Column:
    return F.col("key") < F.col("cut_key")


def _is_at_cutoff() -> Column:
    return F.col("key") == F.col("cut_key")


def _share_at_cutoff(size: Column) -> Column:
    return F.call_function("div", size * F.col("cut_words"), F.col("cut_size"))
