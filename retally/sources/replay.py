"""Replay an archived log in chunks to rebuild a job's state or a stored table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.functions.clock import DAY_MS, window_start_ms
from retally.sources.commits import staging_folder
from retally.sources.files import Folder


def build_range_predicates(
    log_df: DataFrame, column: str, num_chunks: int
) -> list[Column]:
    """Build predicates that split ``log_df`` into ``seq`` or ``ts`` ranges of roughly equal row count.

    They are simple comparisons, so predicate pushdown can skip the files outside each range.
    """
    is_timestamp = column == "ts"
    numeric_column = F.unix_micros(column) if is_timestamp else F.col(column)
    fractions = [index / num_chunks for index in range(1, num_chunks)]
    quantiles = (
        log_df.agg(F.percentile_approx(numeric_column, fractions, 100)).first()[0]
        if fractions
        else None
    )
    bounds = [
        F.timestamp_micros(F.lit(value)) if is_timestamp else F.lit(value)
        for value in quantiles or []
    ]
    above_bounds = [
        F.lit(True),
        *[F.col(column) > bound for bound in bounds],
        F.lit(False),
    ]
    return [
        above_lower & ~above_upper
        for above_lower, above_upper in pairwise(above_bounds)
    ]


def build_hash_predicates(num_chunks: int) -> list[Column]:
    """Build predicates that hash-partition a log into chunks, ignoring record order."""
    return [
        F.pmod(F.xxhash64("seq"), F.lit(num_chunks)) == index
        for index in range(num_chunks)
    ]


def deliver(
    log_df: DataFrame, predicates: Sequence[Column], target_dir: str
) -> Iterator[str]:
    """Copy ``log_df`` into ``target_dir`` one chunk per iteration, yielding each chunk's path."""
    target_folder = Folder(log_df.sparkSession, target_dir)
    chunk_column = F.array_position(F.array(*predicates), True)
    with staging_folder(target_folder) as staging:
        log_df.withColumn("piece", chunk_column).write.partitionBy("piece").parquet(
            staging.path
        )
        for chunk_id in sorted(
            int(name.removeprefix("piece=")) for name in staging.names()
        ):
            chunk_folder = target_folder / f"piece-{chunk_id}"
            (staging / f"piece={chunk_id}").move_to(chunk_folder)
            yield chunk_folder.path


def build_last_day_predicate(log_df: DataFrame) -> Column:
    """Build a predicate that matches records on the UTC day of the log's latest ``ts``."""
    midnight_ms = log_df.agg(window_start_ms(F.max("ts"), DAY_MS)).first()[0] or 0
    return F.col("ts") >= F.timestamp_millis(F.lit(midnight_ms))
