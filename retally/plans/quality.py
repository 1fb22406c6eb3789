"""Data quality checks: log validation, bad record quarantine, and field and lateness profiling."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.functions import json_fields
from retally.functions.clock import DAY_MS, HOUR_MS, SECOND_MS
from retally.operators.payloads import explode_payload_fields
from retally.operators.running import with_running_aggregates
from retally.plans import accounts, colours, ratings, words
from retally.sources.commits import AppendOnlyTable
from retally.sources.logs import LOG_SCHEMA, check_log_schema, read_log

DECODERS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "rating_actions": ratings.decode_actions,
    "account_transactions": accounts.decode_transactions,
    "colour_lines": colours.decode_lines,
    "text_lines": words.decode_lines,
}
"""Decoder for each log source. Each one sets ``reason`` on bad records."""

JSON_FIELDS = {
    "rating_actions": ratings.FIELDS,
    "account_transactions": accounts.TRANSACTION_FIELDS,
}
"""Payload fields read by the job for each JSON log source."""

REJECT_SCHEMA = "seq bigint, ts timestamp, key string, value string, reason string"


class BadRecordError(ValueError):
    """Raised when strict validation finds a bad record in a log."""


def get_rejected_records(decoded_df: DataFrame) -> DataFrame:
    """Return the bad records of a decoded log, with their original columns and ``reason``."""
    return decoded_df.filter(F.col("reason").isNotNull()).select(
        *LOG_SCHEMA.names, "reason"
    )


def raise_on_rejects(decoded_df: DataFrame) -> None:
    """Raise :class:`BadRecordError` for the bad record with the lowest ``seq``, if there is one."""
    first_reject = (
        get_rejected_records(decoded_df).select("seq", "reason").orderBy("seq").first()
    )
    if first_reject is not None:
        raise BadRecordError(
            f"bad record at seq {first_reject.seq}: {first_reject.reason}"
        )


def union_by_source(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, adding each DataFrame's key as a leading ``source`` column."""
    tagged_dfs = [
        df.select(F.lit(source).alias("source"), "*") for source, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def quarantine_rejects(logs: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Append bad records not already in ``path/<source>``, and return all quarantined records."""
    quarantined_dfs = {}
    for source, log in logs.items():
        table = AppendOnlyTable(log.sparkSession, f"{path}/{source}", REJECT_SCHEMA)
        new_rejects_df = get_rejected_records(DECODERS[source](log)).join(
            table.read(), "seq", "left_anti"
        )
        table.commit(new_rejects_df, f"rejects-{uuid.uuid4().hex}")
        quarantined_dfs[source] = table.read()
    return union_by_source(quarantined_dfs)


def audit_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one audit row per log, including empty logs, with its reject count and first bad record."""
    rejected_seq = F.when(F.col("reason").isNotNull(), F.col("seq"))
    metrics = [
        F.count("*").alias("records"),
        F.count("reason").alias("rejected"),
        F.min(rejected_seq).alias("first_seq"),
        F.min_by("reason", rejected_seq).alias("first_reason"),
    ]
    audit_dfs = {
        source: DECODERS[source](log).agg(*metrics) for source, log in logs.items()
    }
    return union_by_source(audit_dfs).withColumn("passed", F.col("rejected") == 0)


def validate_and_publish_log(
    spark: SparkSession, source: str, path: str, copy_to: str | None = None
) -> DataFrame:
    """Return the log at ``path`` after validating its schema and every record.

    If ``copy_to`` is set, the validated log is copied there atomically, so the destination can
    safely be inside a job's input directory.
    """
    check_log_schema(spark, path)
    log = read_log(spark, path)
    audit = audit_logs({source: log}).first()
    if not audit.passed:
        raise BadRecordError(
            f"{source} has {audit.rejected} bad records; "
            f"the first is at seq {audit.first_seq}: {audit.first_reason}"
        )
    if copy_to is not None:
        parent_dir, commit_name = posixpath.split(copy_to.rstrip("/"))
        AppendOnlyTable(spark, parent_dir or ".", LOG_SCHEMA).commit(log, commit_name)
    return log


def profile_json_fields(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the record count and ``seq`` range for each source, top-level JSON field and type."""
    fields_df = union_by_source(
        {
            source: explode_payload_fields(log, JSON_FIELDS[source])
            for source, log in logs.items()
        }
    )
    json_type = json_fields.json_type(F.col("token")).alias("json_type")
    return fields_df.groupBy("source", F.col("name").alias("field"), json_type).agg(
        F.count("*").alias("records"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def profile_lateness(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Bucket each log's records by how far they lag stream time, the maximum ``ts`` seen so far."""
    event_time = F.unix_millis("ts").alias("own_ms")
    event_times_df = union_by_source(
        {source: log.select("seq", event_time) for source, log in logs.items()}
    )
    stream_times_df = with_running_aggregates(
        event_times_df, ["source"], {"stream_ms": (F.max, F.col("own_ms"))}
    )
    lateness = F.col("stream_ms") - F.col("own_ms")
    bucket = (
        F.when(lateness == 0, "in_order")
        .when(lateness < 30 * SECOND_MS, "under_30s")
        .when(lateness < HOUR_MS, "under_1h")
        .when(lateness < DAY_MS, "under_24h")
        .otherwise("overdue")
    )
    return stream_times_df.groupBy("source", bucket.alias("band")).agg(
        F.count("*").alias("records"), F.max(lateness).alias("max_lateness_ms")
    )
