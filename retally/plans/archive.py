"""Archive and audit messages captured from a broker's partitioned topics."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retally.operators.running import with_running_aggregates
from retally.scratch import short_lived_tables
from retally.sources.commits import AppendOnlyTable, staging_folder
from retally.sources.files import Folder

MESSAGE_SCHEMA = "message_id bigint, topic string, partition int, offset bigint, ts timestamp, key string, value string"
MESSAGE_ORDER = ("ts", "partition", "offset", "message_id")
"""Total ordering of a topic's messages, independent of batch or run boundaries."""

# Offsets are sorted in buckets of 2^16, so that no task receives a whole topic partition.
_OFFSET_BUCKET_BITS = 16


def topic_log_path(archive_path: str, topic: str) -> str:
    """Return the path of a topic's log, readable by the jobs and :func:`retally.sources.logs.read_log`."""
    return f"{archive_path}/log-{quote(topic, safe='').replace('~', '%7E').replace('%', '~')}"


def read_archived_messages(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the records of all topic logs, with ``seq`` and the original message columns."""
    return _open_archive(spark, archive_path).read()


def archive_topics(spark: SparkSession, messages_path: str, archive_path: str) -> None:
    """Append new messages to each topic's log, continuing ``seq`` without gaps.

    Each log is extended in one atomic commit, and input is deduplicated against the log itself. An
    interrupted run, a rerun or input with already archived messages causes no loss or duplicates.
    """
    messages_df = spark.read.schema(MESSAGE_SCHEMA).parquet(messages_path)
    min_ts_us = messages_df.agg(F.min(F.unix_micros("ts"))).first()[0]
    if min_ts_us is None:
        return
    archived_df = read_archived_messages(spark, archive_path)
    archive_dir = Folder(spark, archive_path)
    recent_archived_df = archived_df.filter(
        F.col("ts") >= F.timestamp_micros(F.lit(min_ts_us))
    )
    new_messages_df = messages_df.join(
        recent_archived_df, "message_id", "left_anti"
    ).withColumn("order", F.struct(*MESSAGE_ORDER))
    latest_runs = [
        f"{log_name}/{run}"
        for log_name in archive_dir.names()
        for run in (archive_dir / log_name).names()[-1:]
    ]
    max_seq_df = (
        _open_archive(spark, archive_path)
        .read(latest_runs)
        .groupBy("topic")
        .agg(F.max("seq").alias("seq"))
    )
    with short_lived_tables(), staging_folder(archive_dir) as staging_dir:
        sequenced_df = with_running_aggregates(
            new_messages_df,
            ["topic"],
            {"seq": (F.sum, F.lit(1).cast("bigint"))},
            ["order"],
            max_seq_df,
        )
        sequenced_df.drop("order").withColumn(
            "log", _escaped_topic_name()
        ).write.partitionBy("log").parquet(staging_dir.path)
        for partition_name in staging_dir.names():
            log_dir = archive_dir / partition_name.removeprefix("log=")
            run_number = (
                max(
                    (int(run.removeprefix("run-")) for run in log_dir.names()),
                    default=0,
                )
                + 1
            )
            (staging_dir / partition_name).move_to(log_dir / f"run-{run_number:09d}")


def audit_partitions(messages_df: DataFrame) -> DataFrame:
    """Report message counts, offset gaps and keys shared with other partitions, per topic partition."""
    audit_df = _compute_offset_stats(messages_df).join(
        _compute_key_stats(messages_df), ["topic", "partition"], "left"
    )
    return audit_df.fillna({"distinct_keys": 0, "split_keys": 0})


def _open_archive(spark: SparkSession, archive_path: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, archive_path, f"seq bigint, {MESSAGE_SCHEMA}")


def _escaped_topic_name() -> Column:
    """Build the last segment of :func:`topic_log_path`, escaping unsafe characters as ``~`` plus hex."""
    escaped = F.replace(
        F.replace(F.url_encode("topic"), F.lit("+"), F.lit("%20")),
        F.lit("*"),
        F.lit("%2A"),
    )
    return F.concat(F.lit("log-"), F.translate(escaped, "%", "~"))


def _compute_offset_stats(messages_df: DataFrame) -> DataFrame:
    """Compute offset statistics per partition, finding gaps within buckets and then between them."""
    partition_keys = ["topic", "partition"]
    offsets_df = messages_df.groupBy(*partition_keys, "offset").agg(
        F.count("*").alias("messages"), F.count_if(F.isnull("key")).alias("null_keys")
    )
    zero = F.lit(0).cast("bigint")
    range_bounds = dict.fromkeys(("first_offset", "last_offset"), F.col("offset"))
    ranges_df = offsets_df.withColumns(
        {**range_bounds, "missing_offsets": zero, "longest_gap": zero}
    )
    ranges_df = ranges_df.withColumn(
        "stretch", F.shiftright("offset", _OFFSET_BUCKET_BITS)
    )
    for keys in ([*partition_keys, "stretch"], partition_keys):
        previous_offset = F.lag("last_offset").over(
            Window.partitionBy(*keys).orderBy("first_offset")
        )
        ranges_df = (
            ranges_df.withColumn(
                "gap", F.zeroifnull(F.col("first_offset") - previous_offset - 1)
            )
            .groupBy(*keys)
            .agg(
                F.sum("messages").alias("messages"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
                F.sum(F.col("missing_offsets") + F.col("gap")).alias("missing_offsets"),
                F.max(F.greatest("longest_gap", "gap")).alias("longest_gap"),
                F.sum("null_keys").alias("null_keys"),
            )
        )
    return ranges_df


def _compute_key_stats(messages_df: DataFrame) -> DataFrame:
    """Count each partition's distinct keys and those that also appear in other partitions.

    Deduplicating first limits a key's window to one row per partition, even for hot keys.
    """
    distinct_keys_df = (
        messages_df.select("topic", "partition", "key").dropna(subset="key").distinct()
    )
    flagged_df = distinct_keys_df.withColumn(
        "is_split", F.count("*").over(Window.partitionBy("topic", "key")) > 1
    )
    agg_columns = F.count("*").alias("distinct_keys"), F.count_if("is_split").alias(
        "split_keys"
    )
    return flagged_df.groupBy("topic", "partition").agg(*agg_columns)
