"""Running totals within groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGES_PER_PARTITION = 4


def with_exclusive_prefix_sum(
    df: DataFrame, group_col: str, key: str, weight: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over the group's preceding rows, ordered by ``key``.

    ``key`` is a 64-bit hash, so its leading bits split each group into even ranges without sampling. Range
    totals are computed first. Each range is then sorted independently, preceded by a synthetic offset row
    that holds the total weight of all earlier ranges. The number of ranges does not affect the result.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (_RANGES_PER_PARTITION * n_partitions).bit_length()
    with_ranges = df.withColumns(
        {"_range": F.shiftright(key, 64 - range_bits), "_weight": weight}
    )

    def sum_preceding(window: Window) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_weight").over(cumulative_window) - F.col("_weight")

    range_offsets = (
        with_ranges.groupBy(group_col, "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumns(
            {
                "_weight": sum_preceding(
                    Window.partitionBy(group_col).orderBy("_range")
                ),
                "_real": F.lit(False),
            }
        )
    )
    return (
        with_ranges.withColumn("_real", F.lit(True))
        .unionByName(range_offsets, allowMissingColumns=True)
        .withColumn(
            output_col,
            sum_preceding(
                Window.partitionBy(group_col, "_range").orderBy("_real", key)
            ),
        )
        .filter("_real")
        .drop("_range", "_weight", "_real")
    )
