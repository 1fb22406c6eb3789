"""Top-N and ranking operators that avoid sorting a whole table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retally.scratch import materialize


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a 1-based ``position`` column."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_global_position(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a global 1-based row number as ``position``. Ties are broken arbitrarily.

    Each task sorts and numbers one range partition. Only the per-partition row counts are summed
    in a single task, and the resulting offsets are broadcast.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(id_columns))
    partition_stats_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    offset = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_last")
    joined_df = sorted_df.join(
        F.broadcast(partition_stats_df.select("_range", offset.alias("_shift"))),
        "_range",
    )
    return joined_df.withColumn("position", F.col("_place") + F.col("_shift")).drop(
        *id_columns, "_shift"
    )


def rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``, defined as 1 plus the number of rows with a greater ``count_col``.

    Only the distinct counts are sorted. Counts that sum to n have at most sqrt(2n) distinct
    values (1.4 million for a trillion records), which also bounds the size of the broadcast.
    """
    df = materialize(df)
    higher_counts_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks_df = (
        df.groupBy(count_col)
        .agg(F.count("*").alias("_ties"))
        .select(
            count_col,
            (F.coalesce(F.sum("_ties").over(higher_counts_window), F.lit(0)) + 1).alias(
                rank_col
            ),
        )
    )
    return df.join(F.broadcast(ranks_df), count_col).select(*df.columns, rank_col)
