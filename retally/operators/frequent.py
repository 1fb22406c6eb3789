"""Approximate frequent items (heavy hitters) using a fixed-size summary.

Implements the mergeable Misra-Gries summary of Agarwal et al., "Mergeable summaries" (PODS 2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, estimate bigint, total bigint"


def merge_into_summary(summary: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Merge the occurrences in ``items``, one array of non-null items per row, into ``summary``.

    The result has at most ``size + 1`` rows. ``total`` is exact, and an item's ``estimate`` (0 if
    the item is absent) undercounts by at most ``total / (size + 1)``.
    """
    # Encode the total as the count of a null sentinel item, so one aggregation yields both it and the item counts.
    arrays = items.toDF("items").filter(F.size("items") > 0)
    exploded = arrays.select(
        F.size("items").alias("all"),
        F.explode(F.array_append("items", F.lit(None))).alias("item"),
    )
    is_total = F.col("item").isNull()
    counts = (
        exploded.select(
            "item", F.when(is_total, F.col("all")).otherwise(1).alias("estimate")
        )
        .union(summary.select("item", "estimate"))
        .union(summary.agg(F.lit(None).cast("string"), F.max("total")))
        .groupBy("item")
        .agg(F.sum("estimate").alias("estimate"))
    )
    top_counts = counts.orderBy(is_total.desc(), F.desc("estimate"), "item").limit(
        size + 2
    )
    global_window = Window.partitionBy()
    is_over_capacity = F.count("*").over(global_window) == size + 2
    decrement = F.when(
        is_over_capacity, F.min("estimate").over(global_window)
    ).otherwise(0)
    return top_counts.select(
        "item",
        (F.col("estimate") - decrement).alias("estimate"),
        F.max("estimate").over(global_window).alias("total"),
    ).filter(~is_total)
