"""Parallel reader for raw CSV records whose quoted fields may contain line breaks.

Spark's ``multiLine`` reader assigns a whole file to one task, so all files are read as splittable text
instead. Each block (input split) is summarised by its effect on the quote state. Chaining those summaries
gives each block's initial state, and multiline records are then reassembled, even across block boundaries.

No line is ever lost. The first line is the header. A line with an improperly closed quote becomes its own
record and does not affect how the following lines are parsed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.csv_text import completes_record, has_unclosed_quote
from forecourt.operators.joins import lookup_join
from forecourt.sources.files import literal_path
from forecourt.sources.scratch import create_small_dataframe, materialize

# A quote that spans more lines than this is treated as unclosed, which bounds task memory.
MAX_RECORD_LINES = 10_000

_BLOCK_KEY = ["file_name", "block"]
_BLOCK_CONTEXT_SCHEMA = (
    "file_name string, block long, is_crlf boolean, shift long, starts_open int,"
    " later_end long, later_completes boolean"
)


class CsvFiles:
    """CSV files in a folder, scanned once. ``header_lines`` maps each file name to its first line."""

    def __init__(self, spark: SparkSession, folder: str, names: Sequence[str]):
        # Materialize the lines, because a second scan might split the files differently.
        self._lines = materialize(
            _scan_lines(spark, [f"{folder}/{name}" for name in names])
        )
        self._blocks: dict[str, list[Row]] = {name: [] for name in names}
        # Safe to collect: one row per input split, which the driver already listed to plan the scan.
        for block in sorted(_summarise_blocks(self._lines).collect()):
            self._blocks[block.file_name].append(block)
        self.header_lines = {
            name: blocks[0].header if blocks else ""
            for name, blocks in self._blocks.items()
        }

    def records(self, names: Sequence[str]) -> DataFrame:
        """Return the non-empty records of the given files, excluding headers.

        Columns are ``file_name``, ``record_text`` (the raw text without its trailing line ending) and
        ``position`` (its last line number). Each file's line ending, LF or CRLF, is inferred from its header.
        """
        contexts = [
            context
            for name in names
            for context in _propagate_block_state(self._blocks[name])
        ]
        spark = self._lines.sparkSession
        lines_with_context = lookup_join(
            self._lines,
            create_small_dataframe(spark, contexts, _BLOCK_CONTEXT_SCHEMA),
            _BLOCK_KEY,
            "inner",
        )
        # An explicit partition count stops AQE from coalescing by size, which underestimates parsing cost.
        num_partitions = (
            min(len(contexts), int(spark.conf.get("spark.sql.shuffle.partitions"))) or 1
        )
        merged = _merge_multiline_records(
            _find_record_ends(
                lines_with_context.repartition(num_partitions, *_BLOCK_KEY)
            )
        )
        text = F.when(
            F.col("is_crlf"), F.regexp_replace("text", r"\r\z", "")
        ).otherwise(F.col("text"))
        records = merged.select("file_name", "position", text.alias("record_text"))
        return records.filter(F.col("record_text") != "")


def _scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines and flag whether each sets (``forces``), toggles (``flips``) or preserves the quote state."""
    # Spark percent-encodes file names but leaves "+" unescaped, which url_decode would turn into a space.
    encoded_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    lines = spark.read.text(list(map(literal_path, paths)), lineSep="\n").select(
        F.url_decode(encoded_name).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("text"),
        has_unclosed_quote(F.col("value")).alias("opens"),
        completes_record(F.col("value")).alias("completes"),
    )
    opens = F.col("opens")
    completes = F.col("completes")
    flips_state = opens & completes.eqNullSafe(True)
    forced_state = F.when(
        ~flips_state & (opens | completes.isNotNull()), opens.cast("int")
    )
    return lines.withColumns({"flips": flips_state, "forces": forced_state}).drop(
        "opens"
    )


def _summarise_blocks(lines: DataFrame) -> DataFrame:
    serial = F.col("serial")
    forced_serial = F.when(F.isnotnull("forces"), serial)
    end_serial = F.when(F.isnotnull("completes"), serial)
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        F.min_by(F.when(F.col("block") == 0, F.col("text")), serial).alias("header"),
        F.count("*").alias("lines"),
        F.min(serial).alias("first_serial"),
        F.min(end_serial).alias("first_end"),
        F.min_by("completes", end_serial).alias("first_completes"),
        F.max_by("forces", forced_serial).alias("forces"),
        F.coalesce(F.max(forced_serial), F.lit(-1)).alias("forced_at"),
        F.collect_list(F.when(F.col("flips"), serial)).alias("flips"),
    )
    return blocks.withColumn(
        "flips",
        F.size(F.filter("flips", lambda flip_serial: flip_serial > F.col("forced_at"))),
    )


def _propagate_block_state(blocks: Sequence[Row]) -> Iterator[tuple]:
    """Yield the line number offset, initial quote state and following record end for each block of a file."""
    line_offsets = accumulate((block.lines for block in blocks), initial=0)
    shifts = [
        offset - block.first_serial
        for block, offset in zip(blocks, line_offsets, strict=False)
    ]
    states = [0]
    for block in blocks:
        states.append(
            ((states[-1] if block.forces is None else block.forces) + block.flips) % 2
        )
    next_end = (None, None)
    for block, shift, state in reversed(
        list(zip(blocks, shifts, states, strict=False))
    ):
        yield block.file_name, block.block, blocks[0].header.endswith(
            "\r"
        ), shift, state, *next_end
        if block.first_end is not None:
            next_end = (block.first_end + shift, block.first_completes)


def _find_record_ends(lines: DataFrame) -> DataFrame:
    """Number the lines and, within each multiline record, set ``record_end`` to its last line number."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("serial")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    position = F.col("position")
    flip_count = F.col("flipped")
    # The quote state is the last forced state (or the block's initial state), toggled by each later flip.
    is_open = (
        F.coalesce(
            F.last(F.col("forces") + flip_count, True).over(running_window),
            "starts_open",
        )
        + flip_count
    ) % 2
    was_open = F.coalesce(F.lag("is_open").over(block_window), "starts_open")
    candidate_end = F.when(F.isnotnull("completes"), F.struct(position, "completes"))
    end_after_block = F.struct(
        F.col("later_end").alias("position"),
        F.col("later_completes").alias("completes"),
    )
    reverse_window = Window.partitionBy(*_BLOCK_KEY).orderBy(F.desc("serial"))
    lookahead_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    next_end = F.coalesce(
        F.last(candidate_end, True).over(lookahead_window), end_after_block
    )
    ends_here = (F.col("was_open") == 1) & F.col("completes")
    ends_later = (F.col("is_open") == 1) & F.col("next_end.completes")
    record_end = F.when(ends_here, position).when(
        ends_later, F.col("next_end.position")
    )
    return (
        lines.withColumn("position", F.col("serial") + F.col("shift"))
        .filter(position > 0)
        .withColumn("flipped", F.count_if("flips").over(running_window))
        .withColumn("is_open", is_open)
        .withColumn("was_open", was_open)
        .withColumn("next_end", next_end)
        .select(
            "file_name", "is_crlf", "position", "text", record_end.alias("record_end")
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    is_multiline = (
        F.col("record_end") - F.col("position") <= MAX_RECORD_LINES
    ).eqNullSafe(True)
    parts = F.col("parts")
    merged_record = F.struct(
        F.col("record_end").alias("position"),
        F.array_join(parts["text"], "\n").alias("text"),
    )
    records = F.when(F.size(parts) > MAX_RECORD_LINES, parts).otherwise(
        F.array(merged_record)
    )
    merged = (
        lines.filter(is_multiline)
        .groupBy("file_name", "is_crlf", "record_end")
        .agg(F.sort_array(F.collect_list(F.struct("position", "text"))).alias("parts"))
        .select("file_name", "is_crlf", F.inline(records))
    )
    return lines.filter(~is_multiline).drop("record_end").union(merged)
