"""Build validity periods from timestamped observations (a type 2 slowly changing dimension)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.ordering import add_row_number
from forecourt.operators.skew import HotKeys

# Adds ``version_no`` and ``neighbour``, the per-key lead or lag of a column at the given offset.
Sequencer = Callable[[DataFrame, str, str, int], DataFrame]


def build_validity_periods(
    observations: DataFrame, key: str, *, skew_from: DataFrame | None = None
) -> DataFrame:
    """Merge each key's consecutive observations of the same state into one version.

    ``observations`` has one row per non-null key and ``valid_from``, with a struct ``state``.
    Returns the first row of each version, with a 1-based ``version_no`` and ``valid_to``, the start
    of the next version. Hot keys are range-partitioned across tasks; all other keys use a window.
    """
    hot_keys = HotKeys.find(observations if skew_from is None else skew_from, [key])
    periods = _build_periods(
        observations.filter(~hot_keys.is_hot()), key, _sequence_in_window
    )
    if hot_keys:
        periods = periods.union(
            _build_periods(
                observations.filter(hot_keys.is_hot()), key, _sequence_by_range
            )
        )
    return periods


def _build_periods(
    observations: DataFrame, key: str, sequencer: Sequencer
) -> DataFrame:
    is_change = ~F.equal_null("state", "neighbour")
    state_changes = (
        sequencer(observations, key, "state", -1)
        .filter(is_change)
        .select(observations.columns)
    )
    return sequencer(state_changes, key, "valid_from", 1).select(
        key,
        F.col("version_no").cast("int"),
        "state",
        "valid_from",
        F.col("neighbour").alias("valid_to"),
    )


def _sequence_in_window(
    rows: DataFrame, key: str, column: str, distance: int
) -> DataFrame:
    window = Window.partitionBy(key).orderBy("valid_from")
    neighbour = F.lead(column, distance) if distance > 0 else F.lag(column, -distance)
    return rows.withColumns(
        {"version_no": F.row_number().over(window), "neighbour": neighbour.over(window)}
    )


def _sequence_by_range(
    rows: DataFrame, key: str, column: str, distance: int
) -> DataFrame:
    numbered = add_row_number(rows, [key], ["valid_from"], "version_no")
    neighbours = numbered.select(
        key,
        (F.col("version_no") - distance).alias("version_no"),
        F.col(column).alias("neighbour"),
    )
    return numbered.join(neighbours, [key, "version_no"], "left")
