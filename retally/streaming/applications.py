"""Job registry by application id, and builders that connect the five main jobs to their default topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from retally.plans.archive import MESSAGE_ORDER, MESSAGE_SCHEMA
from retally.sources.broker import ORDER_BY_TIME, Broker, to_log_records
from retally.sources.logs import stream_log
from retally.streaming import (
    accounts,
    activity,
    colours,
    rating_aggregates,
    ratings,
    sessions,
    topics,
    words,
)
from retally.streaming.job import Job
from retally.streaming.locations import Output

JOBS = {
    "rating-stats": ratings.rating_stats_job,
    "most-read-books": activity.most_read_books_job,
    "account-balance": accounts.account_balance_job,
    "favourite-colour": colours.favourite_colour_job,
    "word-count": words.word_count_job,
    "current-ratings": ratings.current_ratings_job,
    "rating-spread": rating_aggregates.rating_aggregates_job,
    "book-leaderboard": ratings.leaderboard_job,
    "rating-windows": activity.windowed_counts_job,
    "resend-filter": activity.resend_filter_job,
    "rating-ingest": activity.ingest_job,
    "rating-sessions": sessions.sessions_job,
    "account-status-feed": accounts.status_feed_job,
    "transaction-relay": accounts.relay_job,
    "frequent-words": words.frequent_words_job,
}
"""Factories for all jobs that require only one source, an output and a state directory."""

APPLICATION_INPUT_TOPICS = {
    "rating-stats": topics.RATING_ACTIONS,
    "most-read-books": topics.RATING_ACTIONS,
    "account-balance": topics.TRANSACTIONS,
    "favourite-colour": topics.COLOUR_LINES,
    "word-count": topics.TEXT_LINES,
}
"""The input topic of each of the five main jobs."""


def build_broker_job(
    broker: Broker,
    application_id: str,
    state_root: str,
    order: Sequence[str] = ORDER_BY_TIME,
) -> Job:
    """Build a main job that reads from and publishes to ``broker``, checkpointed under its application id."""
    source = broker.subscribe(APPLICATION_INPUT_TOPICS[application_id], order)
    return JOBS[application_id](
        broker.spark, source, broker, f"{state_root}/{application_id}"
    )


def build_job_from_messages(
    spark: SparkSession,
    messages_path: str,
    application_id: str,
    output: Output,
    state_root: str,
) -> Job:
    """Build a main job that replays its topic from archived messages, e.g. to rebuild state after broker retention expires."""
    topic_messages = stream_log(spark, messages_path, schema=MESSAGE_SCHEMA).filter(
        F.col("topic") == APPLICATION_INPUT_TOPICS[application_id]
    )
    return JOBS[application_id](
        spark,
        to_log_records(topic_messages, MESSAGE_ORDER),
        output,
        f"{state_root}/{application_id}",
    )
