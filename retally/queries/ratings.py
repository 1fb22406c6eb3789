"""Queries on live ratings and their statistics, computed in one batch or maintained incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.plans import maintenance, ratings
from retally.plans.ratings import USER_BOOK_KEY
from retally.queries import datasets
from retally.queries.datasets import RATING_ACTIONS, valid_actions
from retally.scratch import make_scratch_path
from retally.sources import replay


def rating_actions_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's decode status, with typed fields populated for valid records only."""
    is_valid = F.col("reason").isNull()
    field_cols = [
        F.when(is_valid, F.col(name)).alias(name)
        for name in (*USER_BOOK_KEY, "rating", "points")
    ]
    return datasets.load_decoded_actions(spark, data_dir).select(
        "seq", "status", *field_cols
    )


def rating_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog keyed by user and book, with deletes as tombstones (null values)."""
    return ratings.build_rating_changelog(valid_actions(spark, data_dir)).drop("ts")


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live rating for each user-book pair."""
    return ratings.get_live_ratings(valid_actions(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live ratings by rating value."""
    return ratings.compute_distribution(valid_actions(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and average of each user's live ratings."""
    return ratings.compute_statistics(valid_actions(spark, data_dir), "user_id")


def book_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and average of each book's live ratings."""
    return ratings.compute_statistics(valid_actions(spark, data_dir), "book_id")


def top_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 books by average rating among those with at least ten live ratings."""
    return ratings.get_top_rated_books(valid_actions(spark, data_dir))


def current_ratings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into a table one ``ts`` range at a time and return the table, including tombstones."""
    table = maintenance.open_ratings_table(spark, make_scratch_path(spark, "ratings"))
    log_df = datasets.log(spark, data_dir, RATING_ACTIONS)
    valid_df = valid_actions(spark, data_dir)
    for batch_id, predicate in enumerate(
        replay.build_range_predicates(log_df, "ts", datasets.NUM_REPLAY_SPLITS)
    ):
        maintenance.merge_ratings(
            table, valid_df.filter(predicate), f"piece-{batch_id}"
        )
    return table.read().select(
        *USER_BOOK_KEY, "rating", F.col("rating").isNull().alias("deleted"), "seq"
    )


def book_rating_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write book statistics for all but the last day, merge that day in and return the changed books."""
    scratch_dir = make_scratch_path(spark, "books")
    ratings_table = maintenance.open_ratings_table(spark, f"{scratch_dir}/ratings")
    statistics_table = maintenance.open_statistics_table(
        spark, f"{scratch_dir}/statistics", "book_id"
    )
    is_last_day = replay.build_last_day_predicate(
        datasets.log(spark, data_dir, RATING_ACTIONS)
    )
    valid_df = valid_actions(spark, data_dir)
    for commit_name, predicate in (("base", ~is_last_day), ("last-day", is_last_day)):
        maintenance.merge_ratings(
            ratings_table, valid_df.filter(predicate), commit_name
        )
        maintenance.merge_statistics(statistics_table, ratings_table, commit_name)
    changed_df = statistics_table.written_by("last-day").select(
        "book_id", "old_count", "old_sum", "count", "sum"
    )
    return changed_df.withColumnsRenamed({"count": "new_count", "sum": "new_sum"})


def rating_changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the rating changelog, purging tombstones older than a day, and return the table."""
    table = maintenance.open_compacted_changelog_table(
        spark, make_scratch_path(spark, "changelog")
    )
    changelog_df = ratings.build_rating_changelog(valid_actions(spark, data_dir))
    maintenance.compact_changelog(table, changelog_df, "compaction")
    return table.read().drop("ts")
