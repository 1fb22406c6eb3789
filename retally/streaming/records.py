"""Convert rows to records with ``topic``, ``key`` and ``value`` columns, and parse JSON records into rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.plans import quality
from retally.sources.logs import LOG_SCHEMA
from retally.sources.topics import FolderTopics


def to_topic_records(
    df: DataFrame,
    topic: str,
    key: Column | str,
    value: Column | str,
    *extra_columns: str,
) -> DataFrame:
    """Convert each row to a topic record, keeping ``extra_columns`` alongside the key and value."""
    return df.select(F.lit(topic), key, value, *extra_columns).toDF(
        "topic", "key", "value", *extra_columns
    )


def to_json_records(df: DataFrame, topic: str, key_column: str) -> DataFrame:
    """Convert each row to a record keyed by ``key_column``, with the other columns serialized as a JSON object."""
    payload = F.struct(*[name for name in df.columns if name != key_column])
    return to_topic_records(
        df, topic, key_column, F.to_json(payload, {"ignoreNullFields": "false"})
    )


def read_json_topic(
    topics: FolderTopics, topic: str, key_column: str, value_schema: str
) -> DataFrame:
    """Read the latest :func:`to_json_records` record per key, parsing its value with ``value_schema``."""
    parsed = F.from_json("value", value_schema).alias("fields")
    return (
        topics.last_records(topic)
        .select("key", parsed)
        .select(F.col("key").alias(key_column), "fields.*")
    )


def build_reject_records(decoded: DataFrame, topic: str) -> DataFrame:
    """Return the rejected records in ``decoded``, routed to the quarantine ``topic``."""
    return quality.get_rejected_records(decoded).withColumn("topic", F.lit(topic))


def union_with_rejects(records: DataFrame, decoded: DataFrame, topic: str) -> DataFrame:
    """Union ``records`` with the rejects from :func:`build_reject_records`, to publish both in one write."""
    return union_streams(records, build_reject_records(decoded, topic))


def drop_raw_values_if_valid(decoded: DataFrame) -> DataFrame:
    """Set the raw log columns to null in valid records to reduce the size of a cached batch."""
    is_rejected = F.col("reason").isNotNull()
    return decoded.withColumns(
        {name: F.when(is_rejected, F.col(name)) for name in LOG_SCHEMA.names}
    )


def union_streams(*streams: DataFrame) -> DataFrame:
    """Union ``streams`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )
