"""Queries over messages captured from broker topics, including their partitions and offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.plans import archive
from retally.queries.datasets import BROKER_MESSAGES, get_dataset_path
from retally.scratch import make_scratch_path
from retally.sources.topics import (
    BINARY_RECORD_SCHEMA,
    TEXT_RECORD_SCHEMA,
    FolderTopics,
)
from retally.streaming import topics
from retally.streaming.activity import read_windowed_counts
from retally.streaming.applications import (
    APPLICATION_INPUT_TOPICS,
    build_job_from_messages,
)
from retally.streaming.job import drain_concurrently
from retally.streaming.ratings import STATISTICS
from retally.streaming.records import union_streams, to_topic_records

_BINARY_TOPICS = (topics.WORD_COUNTS, topics.COLOUR_COUNTS)
_TEXT_TOPICS = (
    topics.ACCOUNT_STATUS,
    topics.BOOK_ACTION_COUNTS,
    *(topic for _, _, topic in STATISTICS),
)


def topic_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each topic as an ordered log and return the archived records."""
    archive_dir = make_scratch_path(spark, "archive")
    archive.archive_topics(
        spark, get_dataset_path(data_dir, BROKER_MESSAGES), archive_dir
    )
    record_cols = (
        F.unix_millis("ts").alias("ts_ms"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )
    return archive.read_archived_messages(spark, archive_dir).select(
        "topic", "seq", "partition", "offset", *record_cols
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each partition's messages, missing offsets and cross-partition keys, which offsets cannot order."""
    messages_df = spark.read.schema(archive.MESSAGE_SCHEMA).parquet(
        get_dataset_path(data_dir, BROKER_MESSAGES)
    )
    return archive.audit_partitions(messages_df)


def broker_topic_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five main jobs over their captured topics and return each aggregate's latest record.

    Binary values are hex-encoded.
    """
    scratch_dir = make_scratch_path(spark, "jobs")
    messages_path = get_dataset_path(data_dir, BROKER_MESSAGES)
    output = FolderTopics(spark, f"{scratch_dir}/output")
    drain_concurrently(
        [
            build_job_from_messages(
                spark, messages_path, name, output, f"{scratch_dir}/state"
            )
            for name in APPLICATION_INPUT_TOPICS
        ]
    )

    text_dfs = [
        to_topic_records(
            output.last_records(topic, TEXT_RECORD_SCHEMA), topic, "key", "value"
        )
        for topic in _TEXT_TOPICS
    ]
    binary_dfs = [
        to_topic_records(
            output.last_records(topic, BINARY_RECORD_SCHEMA),
            topic,
            "key",
            F.hex("value"),
        )
        for topic in _BINARY_TOPICS
    ]
    count_col = F.col("count").cast("string")
    windowed_df = to_topic_records(
        read_windowed_counts(output),
        topics.WINDOWED_COUNTS,
        "label",
        count_col,
        "window_start_ms",
    )
    records_df = union_streams(*text_dfs, *binary_dfs, windowed_df).select(
        "topic", "key", F.zeroifnull("window_start_ms"), "value"
    )
    return records_df.toDF("topic", "record_key", "window_start_ms", "record_value")
