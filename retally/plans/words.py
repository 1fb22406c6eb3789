"""Word counts over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retally.functions.clock import SECOND_MS, floor_to_multiple
from retally.functions.text import words
from retally.operators.payloads import NULL_VALUE
from retally.operators.running import with_running_aggregates

FLUSH_INTERVAL_MS = 30 * SECOND_MS


def decode_lines(log: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column. Only null lines are rejected."""
    return log.withColumn("reason", F.when(F.col("value").isNull(), NULL_VALUE))


def count_words(lines_df: DataFrame, text_col: str = "value") -> DataFrame:
    """Return the ``count`` of each ``word`` in a batch or streaming DataFrame."""
    return (
        lines_df.select(F.explode(words(F.col(text_col))).alias("word"))
        .groupBy("word")
        .count()
    )


def build_coalesced_updates(
    log: DataFrame, flush_ms: int = FLUSH_INTERVAL_MS
) -> DataFrame:
    """Build the word count changelog, coalescing each word's updates within a flush interval.

    Flushes follow stream time, the maximum ``ts`` seen so far, so a late line goes into the current flush.
    Each word has at most one row per flush, so the final window's partitions grow with time, not data volume.
    """
    aggregates = {"stream_ms": (F.max, F.col("stream_ms"))}
    lines_df = with_running_aggregates(
        log.select("seq", "value", F.unix_millis("ts").alias("stream_ms")),
        [],
        aggregates,
    )
    flush_time = (floor_to_multiple(F.col("stream_ms"), flush_ms) + flush_ms).alias(
        "flush_ms"
    )
    deltas_df = (
        lines_df.select(flush_time, F.explode(words(F.col("value"))).alias("word"))
        .groupBy("flush_ms", "word")
        .agg(F.count("*").alias("added"))
    )
    cumulative_window = (
        Window.partitionBy("word")
        .orderBy("flush_ms")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return deltas_df.withColumn("count", F.sum("added").over(cumulative_window))
