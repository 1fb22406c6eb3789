"""Split the rows of hot keys into contiguous slices that can be processed in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retally.scratch import materialize
from retally.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"
IS_HOT_COLUMN = "_is_hot"
GROUP_ROWS_CONF_KEY = "spark.retally.groupRows"

_MIN_GROUP_ROWS = 10_000
_MAX_GROUP_ROWS = 1_000_000
_MAX_SLICES = 500_000
_SAMPLES_PER_SLICE = 32


class SlicedRows(NamedTuple):
    """Rows with an ``_is_hot`` flag and a ``_slice`` index (0, 1, ... in order for hot keys, else 0).

    Filter hot rows on ``_is_hot``. A predicate on ``_slice`` would be pushed down through each step
    of the binary search that computes it, doubling the expression size every time.
    """

    rows: DataFrame
    has_hot_keys: bool


def get_group_row_limit(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the maximum number of rows of one key to process in a single group.

    The default is 1/16 of the average shuffle partition's rows, clamped to fixed bounds;
    ``spark.retally.groupRows`` overrides it. In both cases ``total_rows`` divided by the result is
    at most 500,000, which bounds the size of every broadcast table of hot keys.
    """
    target_rows = total_rows // (16 * get_shuffle_partitions(spark))
    default_limit = min(max(target_rows, _MIN_GROUP_ROWS), _MAX_GROUP_ROWS)
    row_limit = int(spark.conf.get(GROUP_ROWS_CONF_KEY, None) or default_limit)
    return max(row_limit, total_rows // _MAX_SLICES + 1)


def slice_hot_keys(df: DataFrame, keys: Sequence[str], order: str) -> SlicedRows:
    """Materialize ``df`` and assign slice indexes to the rows of keys that exceed the row limit.

    Sampling only affects the slice boundaries, not the results computed from the slices. The
    boundaries are collected before any row is assigned, so task retries are deterministic.
    """
    spark = df.sparkSession
    materialized_df = materialize(df)
    unsliced = SlicedRows(
        materialized_df.withColumns(
            {IS_HOT_COLUMN: F.lit(False), SLICE_COLUMN: F.lit(0)}
        ),
        has_hot_keys=False,
    )
    total_rows = materialized_df.count()
    row_limit = get_group_row_limit(spark, total_rows)
    if total_rows <= row_limit:
        return unsliced
    boundaries = _sample_slice_boundaries(
        materialized_df, keys, order, row_limit
    ).toArrow()
    if boundaries.num_rows == 0:
        return unsliced

    hot_keys_df = F.broadcast(spark.createDataFrame(boundaries))
    joined_df = materialized_df.join(
        hot_keys_df, F.struct(*keys) == F.col("_key"), "left"
    )
    sliced_df = joined_df.withColumns(
        {IS_HOT_COLUMN: F.col("_cuts").isNotNull(), SLICE_COLUMN: F.lit(0)}
    )
    # Binary search for the number of boundaries at or before each row, one bit per step.
    for bit in reversed(range(max(boundaries["_count"].to_pylist()).bit_length())):
        step = 1 << bit
        reached_boundary = F.get("_cuts", F.col(SLICE_COLUMN) + (step - 1)) <= F.col(
            order
        )
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN,
            F.col(SLICE_COLUMN) + F.when(reached_boundary, step).otherwise(0),
        )
    return SlicedRows(
        sliced_df.select(*materialized_df.columns, IS_HOT_COLUMN, SLICE_COLUMN),
        has_hot_keys=True,
    )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: str, row_limit: int
) -> DataFrame:
    """Return, per hot key, the sorted ``order`` values that start each slice after the first."""
    stride = min(_SAMPLES_PER_SLICE, row_limit)
    sample_df = df.sample(stride / row_limit, seed=0).select(
        F.struct(*keys).alias("_key"), order
    )
    row_index = F.row_number().over(Window.partitionBy("_key").orderBy(order)) - 1
    return (
        sample_df.withColumn(
            "_begins_slice", (row_index > 0) & (row_index % stride == 0)
        )
        .filter("_begins_slice")
        .groupBy("_key")
        .agg(F.sort_array(F.collect_set(order)).alias("_cuts"))
        .withColumn("_count", F.size("_cuts"))
    )
