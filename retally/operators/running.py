"""Skew-tolerant running aggregates and lag/lead values per key.

A plain window sends all rows of a key to one task. These operators split each hot key into slices
and aggregate each slice. The aggregates give every slice a seed row that summarizes all preceding
rows, so the window can then run over the slices in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from retally.operators.slicing import IS_HOT_COLUMN, SLICE_COLUMN, slice_hot_keys

AggregateFunction = Callable[[str], Column]
"""An aggregate that can merge its own partial results: ``F.sum``, ``F.max`` or ``F.min``."""


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, tuple[AggregateFunction, Column]],
    order: Sequence[str] = ("seq",),
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per key, up to and including the current row.

    ``aggregates`` maps a column name to an aggregate function and its input, as in
    ``{"balance": (F.sum, F.col("amount"))}``. If ``keys`` is empty, the aggregates are global.
    ``order`` must be non-null and unique within a key. ``carried`` supplies initial values: it
    must have the ``keys``, a column for each aggregate, and at most one row per key.
    """

    def aggregate_over(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: agg_func(name).over(frame)
            for name, (agg_func, _) in aggregates.items()
        }

    input_df = rows.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    if carried is not None:
        input_df = input_df.unionByName(
            carried.select(*keys, *aggregates), allowMissingColumns=True
        )
    return _prefix_scan(
        input_df,
        keys,
        order,
        summaries={name: agg_func(name) for name, (agg_func, _) in aggregates.items()},
        across_slices=lambda window: aggregate_over(window, -1),
        within_slice=lambda window: aggregate_over(window, Window.currentRow),
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], columns: Mapping[str, str], order: str = "seq"
) -> DataFrame:
    """Add values from the previous row per key (lag); ``columns`` maps new names to existing ones."""

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {name: F.lag(name).over(window) for name in columns}

    input_df = rows.withColumns(
        {name: F.col(source) for name, source in columns.items()}
    )
    last_values = {name: F.max_by(name, order) for name in columns}
    return _prefix_scan(input_df, keys, [order], last_values, lag_columns, lag_columns)


def with_next(
    rows: DataFrame, keys: Sequence[str], columns: Mapping[str, str], order: str = "seq"
) -> DataFrame:
    """Like :func:`with_previous`, but for the next row (lead); ``order`` must be an integer column."""
    reversed_df = rows.withColumn("_backwards", F.bitwise_not(order))
    return with_previous(reversed_df, keys, columns, "_backwards").drop("_backwards")


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summaries: Mapping[str, Column],
    across_slices: Callable[[WindowSpec], dict[str, Column]],
    within_slice: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Run a prefix scan per key, processing the slices of hot keys in parallel.

    Rows with a null order are seed rows: they sort first in their slice and are not returned.
    """
    columns = rows.columns
    if not keys:
        rows = rows.withColumn("_everything", F.lit(0))
        keys = ["_everything"]
    sliced_df, has_hot_keys = slice_hot_keys(rows, keys, order[0])
    if has_hot_keys:
        seed_df = (
            sliced_df.filter(F.col(IS_HOT_COLUMN))
            .groupBy(*keys, SLICE_COLUMN)
            .agg(*[summary.alias(name) for name, summary in summaries.items()])
            .withColumns(across_slices(Window.partitionBy(*keys).orderBy(SLICE_COLUMN)))
        )
        sliced_df = sliced_df.unionByName(seed_df, allowMissingColumns=True)
    scanned_df = sliced_df.withColumns(
        within_slice(Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order))
    )
    return scanned_df.filter(F.col(order[0]).isNotNull()).select(columns)
