"""Queries for rating activity by book and by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retally.plans import activity, estimates
from retally.queries.datasets import load_decoded_actions, valid_actions
from retally.scratch import make_scratch_path


def book_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that reference each book."""
    return activity.book_action_counts(load_decoded_actions(spark, data_dir))


def book_action_counts_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's running count after every record that references it."""
    return activity.book_action_history(load_decoded_actions(spark, data_dir))


def book_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each book's actions and live ratings, ranked by action count."""
    return activity.summarize_books(load_decoded_actions(spark, data_dir))


def most_read_books_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most active books, with their rank on the previous day."""
    return activity.daily_top_books(load_decoded_actions(spark, data_dir))


def rating_counts_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions per rating value and 30-second window, including all late arrivals."""
    return activity.count_by_window(valid_actions(spark, data_dir))


def rating_counts_windowed_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of the 30-second window counts in arrival order, with one-day retention."""
    return activity.windowed_count_history(valid_actions(spark, data_dir))


def rating_window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up action counts per rating value to five-minute, hourly and daily windows, with each value's share."""
    return activity.roll_up_windows(valid_actions(spark, data_dir))


def book_distinct_readers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who have ever acted on each book."""
    return estimates.estimate_distinct_readers(valid_actions(spark, data_dir))


def active_readers_rolling_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each day's users, then estimate daily, weekly and total active users from the sketches."""
    table = estimates.daily_users_table(spark, make_scratch_path(spark, "daily-users"))
    estimates.merge_daily_users(table, valid_actions(spark, data_dir), "backfill")
    return estimates.estimate_rolling_active_users(table.read())
