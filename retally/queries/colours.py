"""Batch and streaming queries on users' favourite colours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.functions.numbers import from_big_endian
from retally.plans import colours
from retally.queries import datasets
from retally.queries.datasets import COLOUR_LINES, load_colour_choices
from retally.sources.topics import BINARY_RECORD_SCHEMA
from retally.streaming import colours as jobs
from retally.streaming import topics


def colour_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned log of valid colour choices."""
    return load_colour_choices(spark, data_dir).drop("ts")


def current_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current favourite colour."""
    return colours.get_current_colours(load_colour_choices(spark, data_dir))


def colour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by their current favourite colour."""
    return colours.colour_counts(load_colour_choices(spark, data_dir))


def colour_counts_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of user counts per colour, including retractions."""
    return colours.colour_count_history(load_colour_choices(spark, data_dir))


def colour_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each colour's daily user count, with the number of users gained and lost."""
    return colours.compute_daily_flows(load_colour_choices(spark, data_dir))


def favourite_colour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming colour count and return each colour's latest count and its bytes as hex."""
    output = datasets.run_job(jobs.favourite_colour_job, spark, data_dir, COLOUR_LINES)
    return output.last_records(topics.COLOUR_COUNTS, BINARY_RECORD_SCHEMA).select(
        F.col("key").alias("colour"),
        from_big_endian(F.col("value")).alias("count"),
        F.hex("value").alias("value_hex"),
    )
