"""Queries that run streaming jobs over the rating actions and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.queries import datasets
from retally.queries.datasets import COLOUR_LINES, RATING_ACTIONS, NUM_REPLAY_SPLITS
from retally.scratch import make_scratch_path
from retally.sources import replay
from retally.sources.commits import AppendOnlyTable
from retally.sources.logs import LOG_SCHEMA
from retally.streaming import activity, ratings, sessions, topics
from retally.streaming.rating_aggregates import rating_aggregates_job
from retally.streaming.records import union_streams, read_json_topic

_TOTAL_TOPICS = {
    "distribution": topics.DISTRIBUTION,
    "user_counts": topics.USER_COUNTS,
    "user_sums": topics.USER_SUMS,
    "book_counts": topics.BOOK_COUNTS,
}
_AVERAGE_TOPICS = {
    "user_averages": topics.USER_AVERAGES,
    "book_averages": topics.BOOK_AVERAGES,
}


def rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rating statistics job and return the latest record per key from its seven outputs."""
    output = datasets.run_job(ratings.rating_stats_job, spark, data_dir, RATING_ACTIONS)

    def read_latest_values(
        output_name: str, topic: str, value_col: str, value_type: str
    ) -> DataFrame:
        return output.last_records(topic).select(
            F.lit(output_name).alias("output"),
            F.col("key").alias("record_key"),
            F.lit(0).cast("bigint").alias("window_start_ms"),
            F.col("value").cast(value_type).alias(value_col),
        )

    windowed_df = activity.read_windowed_counts(output).select(
        F.lit("windowed").alias("output"),
        F.col("label").alias("record_key"),
        "window_start_ms",
        F.col("count").alias("total"),
    )
    total_dfs = [
        read_latest_values(name, topic, "total", "bigint")
        for name, topic in _TOTAL_TOPICS.items()
    ]
    average_dfs = [
        read_latest_values(name, topic, "average", "float")
        for name, topic in _AVERAGE_TOPICS.items()
    ]
    return union_streams(windowed_df, *total_dfs, *average_dfs)


def most_read_books_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming action count and return each book's latest count and raw record value."""
    output = datasets.run_job(
        activity.most_read_books_job, spark, data_dir, RATING_ACTIONS
    )
    return output.last_records(topics.BOOK_ACTION_COUNTS).select(
        F.col("key").alias("book_id"),
        F.col("value").cast("bigint").alias("count"),
        F.col("value").alias("record_value"),
    )


def rating_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream into typed and quarantine tables and summarise both by day and status."""
    output = datasets.run_job(activity.ingest_job, spark, data_dir, RATING_ACTIONS)
    return activity.build_ingest_report(output)


def current_ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log out of order in hash-split batches and return the published live ratings."""
    log_df = datasets.log(spark, data_dir, RATING_ACTIONS)
    output = datasets.replay_job(
        ratings.current_ratings_job,
        log_df,
        replay.build_hash_predicates(NUM_REPLAY_SPLITS),
    )
    return ratings.read_current_ratings(output)


def rating_windows_late_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in order with one day of retention and return each window's latest count."""
    log_df = datasets.log(spark, data_dir, RATING_ACTIONS)
    predicates = replay.build_range_predicates(log_df, "seq", NUM_REPLAY_SPLITS)
    output = datasets.replay_job(activity.windowed_counts_job, log_df, predicates)
    return activity.read_windowed_counts(output).drop("label")


def rating_resend_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream and return each book's counts of unique actions and duplicates."""
    output = datasets.run_job(
        activity.resend_filter_job, spark, data_dir, RATING_ACTIONS
    )
    value_schema = "actions bigint, resends bigint"
    return read_json_topic(output, topics.DEDUPLICATED_ACTIONS, "book_id", value_schema)


def user_stats_bootstrap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill state from all but the last day, stream that day and return each user's statistics."""
    scratch_dir = make_scratch_path(spark, "job")
    input_dir = f"{scratch_dir}/input"
    output_dir = f"{scratch_dir}/output"
    state_dir = f"{scratch_dir}/state"
    log_df = datasets.log(spark, data_dir, RATING_ACTIONS)
    is_last_day = replay.build_last_day_predicate(log_df)
    ratings.backfill_user_statistics(log_df.filter(~is_last_day), state_dir)
    AppendOnlyTable(spark, input_dir, LOG_SCHEMA).commit(
        log_df.filter(is_last_day), "last-day"
    )
    job = ratings.user_statistics_job(spark, input_dir, output_dir, state_dir)
    job.drain()
    value_schema = "count bigint, sum bigint, average float"
    return read_json_topic(job.output, topics.USER_STATISTICS, "user_id", value_schema)


def book_rating_spread_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the count, variance, min and max of each book's live ratings."""
    output = datasets.run_job(rating_aggregates_job, spark, data_dir, RATING_ACTIONS)
    value_schema = "count bigint, variance double, lowest bigint, highest bigint"
    return read_json_topic(output, topics.RATING_AGGREGATES, "book_id", value_schema)


def book_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the final top 100 books by live rating count."""
    output = datasets.run_job(ratings.leaderboard_job, spark, data_dir, RATING_ACTIONS)
    return ratings.read_leaderboard(output)


def rating_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return each user's sessions, split at inactivity gaps of over 30 minutes."""
    output = datasets.run_job(sessions.sessions_job, spark, data_dir, RATING_ACTIONS)
    return sessions.read_sessions(output)


def user_ratings_colour_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the rating and colour streams and return the latest row for each user present in both."""
    scratch_dir = make_scratch_path(spark, "job")
    source_paths = [
        datasets.get_dataset_path(data_dir, dataset)
        for dataset in (RATING_ACTIONS, COLOUR_LINES)
    ]
    job = ratings.user_profiles_job(
        spark, *source_paths, f"{scratch_dir}/output", f"{scratch_dir}/state"
    )
    job.drain()
    value_schema = "colour string, count bigint, average float"
    return read_json_topic(job.output, topics.USER_PROFILES, "user_id", value_schema)
