"""Count rating actions by book and by time, including ratings later updated or deleted."""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retally.functions.clock import (
    DAY_MS,
    SECOND_MS,
    floor_to_multiple,
    to_utc_date,
    format_window_label,
    window_start_ms,
)
from retally.functions.numbers import safe_divide
from retally.operators.ranking import rank_by_count, top_n_per_group
from retally.operators.running import with_running_aggregates
from retally.plans.ratings import USER_BOOK_KEY
from retally.scratch import materialize

# Window size for activity counts, allowed lateness, and the rating bucket used for deletes.
WINDOW_MS = 30 * SECOND_MS
RETENTION_MS = DAY_MS
DELETE_BUCKET = "0"


def accept_records_with_book(decoded: DataFrame) -> DataFrame:
    """Clear the reject ``reason`` of records with a ``book_id``, the only field activity counts need."""
    return decoded.withColumn(
        "reason", F.when(F.col("book_id").isNull(), F.col("reason"))
    )


def book_action_counts(decoded: DataFrame) -> DataFrame:
    """Return the ``count`` of records per book (batch or streaming)."""
    return (
        accept_records_with_book(decoded)
        .filter(F.col("reason").isNull())
        .groupBy("book_id")
        .count()
    )


def book_action_history(decoded: DataFrame) -> DataFrame:
    """Return the running action count per book after each record."""
    actions_df = decoded.filter(F.col("book_id").isNotNull()).select("seq", "book_id")
    return with_running_aggregates(
        actions_df, ["book_id"], {"count": (F.sum, F.lit(1).cast("bigint"))}
    )


def summarize_books(decoded: DataFrame) -> DataFrame:
    """Return each book's action count, live rating statistics and overall rank by action count."""
    seq_if_valid = F.when(F.col("reason").isNull(), F.col("seq"))
    user_book_df = (
        decoded.filter(F.col("book_id").isNotNull())
        .groupBy(*USER_BOOK_KEY)
        .agg(
            F.count("*").alias("actions"),
            F.max_by("points", seq_if_valid).alias("points"),
        )
    )
    books_df = user_book_df.groupBy("book_id").agg(
        F.sum("actions").alias("actions"),
        F.count("points").alias("live_ratings"),
        safe_divide(F.sum("points"), F.count("points")).alias("average"),
    )
    return rank_by_count(books_df, "actions", "action_rank")


def daily_top_books(decoded: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most active books per UTC day, with their previous day's actions and position.

    The previous position is computed by counting higher-ranked books, which avoids a full sort.
    """
    actions_df = decoded.filter(F.col("book_id").isNotNull())
    daily_df = actions_df.groupBy(to_utc_date(F.col("ts")).alias("day"), "book_id")
    daily_df = materialize(daily_df.agg(F.count("*").alias("actions")))
    top_books_df = materialize(
        top_n_per_group(daily_df, ["day"], [F.desc("actions"), F.asc("book_id")], n)
    )

    sort_key = F.struct((-F.col("actions")).alias("behind"), "book_id")
    previous_day_df = daily_df.select(
        F.date_add("day", 1).alias("day"), "book_id", sort_key.alias("standing")
    )
    top_book_keys_df = top_books_df.select("day", "book_id").join(
        previous_day_df, ["day", "book_id"]
    )
    all_book_keys_df = previous_day_df.select("day", F.col("standing").alias("rival"))
    previous_positions_df = (
        # Broadcast at most ``n`` rows per day to avoid shuffling all of a day's books to one task.
        all_book_keys_df.join(F.broadcast(top_book_keys_df), "day")
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(
            "day", "book_id", (-F.col("standing.behind")).alias("previous_actions")
        )
        .agg(F.count("*").alias("previous_position"))
    )
    return (
        top_books_df.join(previous_positions_df, ["day", "book_id"], "left")
        .fillna({"previous_actions": 0})
        .select(
            "day",
            "position",
            "book_id",
            "actions",
            "previous_actions",
            "previous_position",
        )
    )


def count_by_window(
    valid_df: DataFrame, window_ms: int = WINDOW_MS, retention_ms: int | None = None
) -> DataFrame:
    """Count actions per rating string and tumbling window of ``ts`` (batch or streaming).

    A stream evicts a window's state once it sees an action ``retention_ms`` after the window's end.
    """
    group_columns = [_rating_bucket(), F.window("ts", f"{window_ms} milliseconds")]
    if retention_ms is not None:
        # The initial watermark is the epoch, so watermarking ``ts`` itself would drop all earlier windows.
        watermark_ts = F.timestamp_millis(
            F.greatest(window_start_ms(F.col("ts"), window_ms), F.lit(1))
        )
        watermark_delay = f"{window_ms + retention_ms} milliseconds"
        valid_df = valid_df.select(
            "ts", "rating", watermark_ts.alias("opens")
        ).withWatermark("opens", watermark_delay)
        group_columns.append("opens")
    counts_df = valid_df.groupBy(*group_columns).count()
    window_start = F.unix_millis("window.start")
    label = format_window_label(F.col("rating"), window_start, window_ms)
    return counts_df.select(
        "rating", window_start.alias("window_start_ms"), label.alias("label"), "count"
    )


def windowed_count_history(
    valid_df: DataFrame, window_ms: int = WINDOW_MS, retention_ms: int = RETENTION_MS
) -> DataFrame:
    """Return the running window count at each action, or flag it ``expired`` if it arrived too late."""
    window_start = window_start_ms(F.col("ts"), window_ms).alias("window_start_ms")
    actions_df = valid_df.select(
        "seq", _rating_bucket(), window_start, F.unix_millis("ts").alias("stream_ms")
    )
    stream_time_df = with_running_aggregates(
        actions_df, [], {"stream_ms": (F.max, F.col("stream_ms"))}
    )
    is_expired = (
        F.col("stream_ms") >= F.col("window_start_ms") + window_ms + retention_ms
    )
    flagged_df = stream_time_df.withColumn("expired", is_expired).drop("stream_ms")
    aggregates = {"count": (F.sum, (~F.col("expired")).cast("bigint"))}
    counts_df = with_running_aggregates(
        flagged_df, ["window_start_ms", "rating"], aggregates
    )
    return counts_df.withColumn("count", F.when(~F.col("expired"), F.col("count")))


def roll_up_windows(
    valid_df: DataFrame, window_seconds: Sequence[int] = (300, 3600, 86400)
) -> DataFrame:
    """Count actions per rating string at several window sizes, with each rating's ``share``."""
    base_window_start = window_start_ms(
        F.col("ts"), gcd(*window_seconds) * SECOND_MS
    ).alias("start_ms")
    base_counts_df = valid_df.groupBy(base_window_start, _rating_bucket()).count()
    window_start = floor_to_multiple(
        F.col("start_ms"), F.col("window_seconds").cast("bigint") * SECOND_MS
    )
    rollup_df = (
        base_counts_df.withColumn(
            "window_seconds", F.explode(F.lit(list(window_seconds)))
        )
        .groupBy("window_seconds", window_start.alias("window_start_ms"), "rating")
        .agg(F.sum("count").alias("count"))
    )
    window_total = F.sum("count").over(
        Window.partitionBy("window_seconds", "window_start_ms")
    )
    return rollup_df.withColumn("share", F.col("count") / window_total)


def _rating_bucket() -> Column:
    return F.coalesce("rating", F.lit(DELETE_BUCKET)).alias("rating")
