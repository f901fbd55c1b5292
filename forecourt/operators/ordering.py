"""Row numbers, top-N and medians for groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.operators.skew import with_accurate_size
from forecourt.sources.scratch import materialize

# Each histogram bin has a relative width of about 0.1%; under 45,000 bins cover all 64-bit values.
_BINS_PER_LOG_UNIT = 1000


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, with a group spread over many tasks.

    After one range sort, each partition's local row numbers are offset by the group's preceding rows.
    Group columns must not be null, and ``order_by`` should leave no ties.
    """
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    running_window = Window.partitionBy(*group_cols).orderBy("_range")
    rows_before = F.sum("_rows").over(running_window) - F.col("_rows")
    offsets = (
        sorted_df.groupBy(*group_cols, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *group_cols, "_range", (rows_before + 1 - F.col("_first")).alias("_shift")
        )
    )
    with_offsets = sorted_df.join(with_accurate_size(offsets), [*group_cols, "_range"])
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies a limit on ``row_number`` in every task before the shuffle, so even a very large
    group sends few rows to the window.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def lower_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of each group's positive values, using the lower median for even counts.

    A logarithmic histogram locates the narrow bin that contains the median, so only the distinct
    values in that bin need sorting.
    """
    binned = df.filter(F.col(value_col) > 0).select(
        *group_cols,
        value_col,
        F.floor(F.log(value_col) * _BINS_PER_LOG_UNIT).alias("_bin"),
    )
    median_rank = F.ceil(F.sum("count").over(Window.partitionBy(*group_cols)) / 2)
    histogram = (
        binned.groupBy(*group_cols, "_bin").count().withColumn("_rank", median_rank)
    )
    median_bins = with_accurate_size(_entry_at_rank(histogram, group_cols, "_bin"))

    candidates = lookup_join(
        binned, median_bins, [*group_cols, "_bin"], "inner", nulls_match=True
    )
    medians = _entry_at_rank(
        candidates.groupBy(*group_cols, "_rank", value_col).count(),
        group_cols,
        value_col,
    )
    return medians.select(*group_cols, F.col(value_col).alias(output_col))


def _entry_at_rank(
    counts: DataFrame, group_cols: Sequence[str], entry_col: str
) -> DataFrame:
    """Return the histogram entry containing each group's ``_rank``-th row, and the row's rank within it."""
    rows_before = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(entry_col)
    ) - F.col("count")
    return (
        counts.withColumn("_rank", F.col("_rank") - rows_before)
        .filter(F.col("_rank").between(1, F.col("count")))
        .drop("count")
    )
