"""Queries on the change history of ratings and their statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retally.plans import maintenance, rating_history
from retally.queries.datasets import valid_actions
from retally.scratch import make_scratch_path


def rating_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert rating actions to insertions (weight 1) and retractions (weight -1)."""
    return rating_history.build_retractions(valid_actions(spark, data_dir))


def rating_distribution_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of live rating counts per rating value."""
    return rating_history.compute_distribution_history(valid_actions(spark, data_dir))


def rating_averages_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count, sum and average for the affected user and book after each change."""
    return rating_history.compute_statistics_history(valid_actions(spark, data_dir))


def rating_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rating version with its ``seq`` validity range (SCD Type 2) and return the table."""
    table = maintenance.open_versions_table(spark, make_scratch_path(spark, "versions"))
    table.replace(
        rating_history.build_rating_versions(valid_actions(spark, data_dir)), "rebuild"
    )
    return table.read()


def rating_revision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between rating values, including first ratings and deletes."""
    return rating_history.compute_transition_matrix(valid_actions(spark, data_dir))


def book_rating_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an end-of-day snapshot of each book's statistics for every day it had an action."""
    return rating_history.build_daily_book_snapshots(valid_actions(spark, data_dir))


def rating_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings overwritten by a late or redelivered action."""
    return rating_history.find_order_conflicts(valid_actions(spark, data_dir))


def rating_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct user-book pairs that map to the same changelog key."""
    return rating_history.find_key_collisions(valid_actions(spark, data_dir))
