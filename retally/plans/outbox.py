"""Outbox that publishes pending transactions to the balance job's input log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.operators.running import with_running_aggregates
from retally.scratch import short_lived_tables
from retally.sources.commits import AppendOnlyTable

SEND_SCHEMA = "send_id bigint, name string, amount int, time_ms bigint"

_COMMIT_PREFIX = "sends-after-"


def open_transaction_log(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the transaction log. ``send_id`` is null for records not published by the outbox."""
    schema = "seq bigint, ts timestamp, key string, value string, send_id bigint"
    return AppendOnlyTable(spark, path, schema)


def serialize_sends(sends_df: DataFrame) -> DataFrame:
    """Add the record ``key`` and JSON ``value`` to publish for each send."""
    payload = F.struct("name", "amount", F.col("time_ms").alias("time"))
    value = F.to_json(payload, {"ignoreNullFields": "false"})
    return sends_df.withColumns({"key": F.col("name"), "value": value})


def publish_transactions(spark: SparkSession, sends_path: str, log_path: str) -> None:
    """Append unpublished sends to the log in ``send_id`` order, in a single commit.

    Publishing is idempotent: sends are deduplicated against the log itself, so retries within the
    input, overlapping inputs and reruns after a failure never write duplicates.
    """
    log = open_transaction_log(spark, log_path)
    log_df = log.read()
    sends_df = spark.read.schema(SEND_SCHEMA).parquet(sends_path)
    min_send_id, max_send_id = sends_df.agg(F.min("send_id"), F.max("send_id")).first()
    if min_send_id is None:
        return
    # The range predicate is pushed down to Parquet, which skips data from earlier sends.
    published_df = log_df.filter(F.col("send_id").between(min_send_id, max_send_id))
    new_df = sends_df.distinct().join(published_df, "send_id", "left_anti")
    last_seq = _get_max_seq(log)
    with short_lived_tables():
        numbered_df = with_running_aggregates(
            new_df, [], {"seq": (F.sum, F.lit(1).cast("bigint"))}, order=["send_id"]
        )
        seq = (F.col("seq") + last_seq).alias("seq")
        ts = F.current_timestamp().alias("ts")
        records_df = serialize_sends(numbered_df).select(
            seq, ts, "key", "value", "send_id"
        )
        log.commit(records_df, f"{_COMMIT_PREFIX}{last_seq}_{uuid.uuid4().hex}")


def _get_max_seq(log: AppendOnlyTable) -> int:
    """Return the log's maximum ``seq``, at least 0. Commit names give a lower bound, so older files are skipped."""
    suffixes = [
        name.removeprefix(_COMMIT_PREFIX)
        for name in log.names()
        if name.startswith(_COMMIT_PREFIX)
    ]
    lower_bound = max((int(suffix.split("_")[0]) for suffix in suffixes), default=0)
    return (
        log.read().filter(F.col("seq") > lower_bound).agg(F.max("seq")).first()[0]
        or lower_bound
    )
