"""Column profiling for arbitrary tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from forecourt.functions.numbers import sum_or_zero
from forecourt.functions.text import shape, trim_whitespace
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import union_by_name
from forecourt.operators.skew import with_accurate_size
from forecourt.sources.scratch import create_small_dataframe

_COLUMN_KEY = ["table_name", "column_name"]


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute each column's null, exact distinct, top-value, blank and padded counts, and max length.

    Each table is scanned once, and the values of all columns are counted in one shuffle.
    """
    columns = [(name, field) for name, df in tables.items() for field in df.schema]
    column_ids = {
        (name, field.name): column_id for column_id, (name, field) in enumerate(columns)
    }
    values = union_by_name(
        _unpivot_columns(df, [column_ids[name, column] for column in df.columns])
        for name, df in tables.items()
    )
    values = values.groupBy(*values.columns).agg(F.count("*").alias("rows"))

    row_count = F.col("rows")
    text = F.col("string")
    is_present = F.col("is_present")
    stats = values.groupBy("number").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(~is_present, row_count)).alias("null_count"),
        F.count_if(is_present).alias("distinct_count"),
        F.max(F.when(is_present, row_count)).alias("top_count"),
        F.sum(F.when(trim_whitespace(text) == "", row_count)).alias("blank_count"),
        F.sum(F.when(~trim_whitespace(text).isin(F.lit(""), text), row_count)).alias(
            "padded_count"
        ),
        F.max(F.length(text)).alias("max_length"),
    )
    column_metadata = create_small_dataframe(
        values.sparkSession,
        [
            (i, name, field.name, field.dataType == StringType())
            for i, (name, field) in enumerate(columns)
        ],
        "number int, table_name string, column_name string, is_text boolean",
    )
    count_columns = [name for name in stats.columns if name.endswith("_count")]
    text_stats = {
        name: F.when(F.col("is_text"), F.col(name))
        for name in ("blank_count", "padded_count")
    }
    profile = (
        column_metadata.join(stats, "number", "left")
        .fillna(0, count_columns)
        .withColumns(text_stats)
    )
    return profile.drop("number", "is_text")


def _unpivot_columns(df: DataFrame, column_ids: Sequence[int]) -> DataFrame:
    """Unpivot to one row per cell, with the column id in ``number`` and the value in a column named for its type."""
    data_types = dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])

    def build_cell_struct(column_id: int, field: StructField) -> Column:
        typed_values = [
            (
                F.col(field.name)
                if dtype == field.dataType
                else F.lit(None).cast(dtype)
            ).alias(dtype.typeName())
            for dtype in data_types
        ]
        return F.struct(
            F.lit(column_id).alias("number"),
            F.isnotnull(field.name).alias("is_present"),
            *typed_values,
        )

    return df.select(F.inline(F.array(*map(build_cell_struct, column_ids, df.schema))))


def profile_formats(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, share and minimum value of each format pattern (``shape``) per string column."""
    values = union_by_name(
        df.unpivot([], None, "column_name", "value").withColumn(
            "table_name", F.lit(name)
        )
        for name, df in tables.items()
    ).dropna(subset="value")
    patterns = with_accurate_size(
        values.groupBy(*_COLUMN_KEY, shape("value").alias("shape")).agg(
            F.count("*").alias("row_count"), F.min("value").alias("example")
        )
    )
    totals = patterns.groupBy(*_COLUMN_KEY).agg(
        sum_or_zero("row_count").alias("all_rows")
    )
    share = (F.col("row_count") / F.col("all_rows")).alias("share")
    return lookup_join(patterns, totals, _COLUMN_KEY).select(
        *_COLUMN_KEY, "shape", "row_count", share, "example"
    )
