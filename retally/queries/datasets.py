"""Helpers for loading and decoding datasets, and running jobs over them in scratch directories."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from retally.plans import accounts, colours, ratings
from retally.scratch import make_scratch_path
from retally.sources.logs import read_log
from retally.sources.replay import deliver
from retally.sources.topics import FolderTopics
from retally.streaming.job import Job

RATING_ACTIONS = "rating_actions"
ACCOUNT_TRANSACTIONS = "account_transactions"
COLOUR_LINES = "colour_lines"
TEXT_LINES = "text_lines"
TRANSACTION_SENDS = "transaction_sends"
CARD_TRANSACTIONS = "card_transactions"
BROKER_MESSAGES = "broker_messages"
DOCUMENTS = "documents"

NUM_REPLAY_SPLITS = 3

JobBuilder = Callable[[SparkSession, str, str, str], Job]


def get_dataset_path(data_dir: str, dataset: str) -> str:
    return f"{data_dir}/{dataset}.parquet"


def log(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read a raw log dataset without decoding it."""
    return read_log(spark, get_dataset_path(data_dir, dataset))


def load_decoded_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.decode_actions(log(spark, data_dir, RATING_ACTIONS))


def valid_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.actions(load_decoded_actions(spark, data_dir))


def load_live_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.get_live_ratings(valid_actions(spark, data_dir), "points")


def load_decoded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.decode_transactions(log(spark, data_dir, ACCOUNT_TRANSACTIONS))


def load_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.filter_valid_transactions(
        load_decoded_transactions(spark, data_dir)
    )


def load_colour_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return colours.choices(colours.decode_lines(log(spark, data_dir, COLOUR_LINES)))


def run_job(
    build_job: JobBuilder, spark: SparkSession, data_dir: str, dataset: str
) -> FolderTopics:
    """Stream a whole dataset through a new job instance and return its output topics."""
    scratch_dir = make_scratch_path(spark, "job")
    job = build_job(
        spark,
        get_dataset_path(data_dir, dataset),
        f"{scratch_dir}/output",
        f"{scratch_dir}/state",
    )
    job.drain()
    return job.output


def replay_job(
    build_job: JobBuilder, records_df: DataFrame, predicates: Sequence[Column]
) -> FolderTopics:
    """Like :func:`run_job`, but deliver one batch per predicate and restart the job for each batch."""
    spark = records_df.sparkSession
    scratch_dir = make_scratch_path(spark, "job")
    for _ in deliver(records_df, predicates, f"{scratch_dir}/input"):
        build_job(
            spark,
            f"{scratch_dir}/input",
            f"{scratch_dir}/output",
            f"{scratch_dir}/state",
        ).drain()
    return FolderTopics(spark, f"{scratch_dir}/output")
