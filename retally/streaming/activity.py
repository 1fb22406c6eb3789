"""Streaming jobs that count or ingest rating actions, regardless of later updates or deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.functions.clock import to_utc_date
from retally.functions.identity import record_digest
from retally.plans import activity, quality, ratings
from retally.plans.ratings import USER_BOOK_KEY
from retally.sources.logs import LOG_SCHEMA
from retally.sources.topics import FolderTopics
from retally.streaming import topics
from retally.streaming.job import Job
from retally.streaming.locations import Output, Source, open_source
from retally.streaming.records import (
    union_streams,
    drop_raw_values_if_valid,
    build_reject_records,
    to_json_records,
    to_topic_records,
)

_INGESTED_SCHEMA = (
    "seq bigint, ts timestamp, user_id string, book_id string, rating string, day date"
)


def most_read_books_job(
    spark: SparkSession,
    source: Source,
    output: Output,
    state: str,
    strict: bool = False,
) -> Job:
    """Publish each book's running action count as a string, including updates and deletes."""
    job = Job(spark, output, state)
    decoded_df = ratings.decode_actions(open_source(spark, source))
    decoded_df = activity.accept_records_with_book(decoded_df)
    batch_counts_df = job.stage(
        "actions",
        drop_raw_values_if_valid(decoded_df).select(
            *LOG_SCHEMA.names, "reason", "book_id"
        ),
        keep=activity.book_action_counts,
        publish=lambda batch_df: build_reject_records(
            batch_df, topics.BOOK_ACTION_REJECTS
        ),
        strict=strict,
    )
    counts_df = batch_counts_df.groupBy("book_id").agg(
        F.sum("count").cast("string").alias("text")
    )
    job.publish(
        "counts",
        to_topic_records(counts_df, topics.BOOK_ACTION_COUNTS, "book_id", "text"),
    )
    return job


def windowed_counts_job(
    spark: SparkSession,
    source: Source,
    output: Output,
    state: str,
    retention_ms: int = activity.RETENTION_MS,
) -> Job:
    """Publish windowed counts, updating them for late actions until the window's retention expires."""
    job = Job(spark, output, state)
    valid_df = ratings.actions(
        ratings.decode_actions(open_source(spark, source, in_order=True))
    )
    job.publish("windows", build_windowed_count_records(valid_df, retention_ms))
    return job


def build_windowed_count_records(
    valid_df: DataFrame, retention_ms: int | None
) -> DataFrame:
    """Build windowed count records keyed by label, adding the window start since labels repeat daily."""
    counts_df = activity.count_by_window(valid_df, retention_ms=retention_ms)
    count_string = F.col("count").cast("string")
    return to_topic_records(
        counts_df,
        topics.WINDOWED_COUNTS,
        "label",
        count_string,
        "rating",
        "window_start_ms",
    )


def read_windowed_counts(output: FolderTopics) -> DataFrame:
    """Read the latest published count for each rating string and window."""
    schema = "rating string, window_start_ms bigint, key string, value string"
    records_df = output.last_records(
        topics.WINDOWED_COUNTS, schema, ["window_start_ms", "rating"]
    )
    label = F.col("key").alias("label")
    count = F.col("value").cast("bigint").alias("count")
    return records_df.select("rating", "window_start_ms", label, count)


def resend_filter_job(
    spark: SparkSession, source: Source, output: Output, state: str
) -> Job:
    """Publish each book's counts of distinct ``actions`` and duplicate ``resends`` as JSON.

    Records are deduplicated on timestamp, key and value, no matter how far apart they arrive.
    """
    job = Job(spark, output, state)
    book_records_df = ratings.decode_actions(open_source(spark, source)).filter(
        F.col("book_id").isNotNull()
    )
    digests_df = book_records_df.select(record_digest().alias("digest"), "book_id")
    # dropDuplicates shuffles every input row, so pre-aggregate the duplicates within each batch.
    digest_counts_df = job.stage(
        "copies",
        digests_df,
        lambda batch_df: batch_df.groupBy("digest", "book_id").count(),
    )
    deduplicated_df = digest_counts_df.dropDuplicates(["digest"]).select(
        "book_id", F.lit(True).alias("is_first")
    )
    grouped_by_book = union_streams(
        digest_counts_df.select("book_id", "count"), deduplicated_df
    ).groupBy("book_id")
    distinct_count = F.count("is_first")
    metrics_df = grouped_by_book.agg(
        distinct_count.alias("actions"),
        (F.sum("count") - distinct_count).alias("resends"),
    )
    job.publish(
        "figures", to_json_records(metrics_df, topics.DEDUPLICATED_ACTIONS, "book_id")
    )
    return job


def ingest_job(spark: SparkSession, source: Source, output: Output, state: str) -> Job:
    """Write valid actions to ``output/actions``, partitioned by day, and rejects to ``quarantine``.

    The input is read and decoded once. Each table is a file sink with its own commit log, so
    each can fail and resume independently.
    """
    job = Job(spark, output, state)
    if not isinstance(job.output, FolderTopics):
        raise ValueError("tables can only be landed in a folder")
    decoded_df = ratings.decode_actions(open_source(spark, source))
    raw_if_rejected = {
        name: F.when(F.isnotnull("reason"), F.col(name)) for name in ("key", "value")
    }
    decoded_df = job.stage("decoded", decoded_df.withColumns(raw_if_rejected))
    day = to_utc_date(F.col("ts")).alias("day")
    actions_df = ratings.actions(decoded_df).select(
        "seq", "ts", *USER_BOOK_KEY, "rating", day
    )
    writers = {
        "actions": actions_df.writeStream.partitionBy("day"),
        "quarantine": quality.get_rejected_records(decoded_df).writeStream,
    }
    for name, writer in writers.items():
        job.add(
            name, writer.format("parquet").option("path", (job.output.root / name).path)
        )
    return job


def build_ingest_report(output: FolderTopics) -> DataFrame:
    """Summarize all records written by :func:`ingest_job` by UTC day and status."""
    spark, root = output.spark, output.root
    ingested_df = spark.read.schema(_INGESTED_SCHEMA).parquet((root / "actions").path)
    rejected_df = spark.read.schema(quality.REJECT_SCHEMA).parquet(
        (root / "quarantine").path
    )
    action_type = F.when(F.col("rating").isNull(), ratings.DELETE).otherwise(
        ratings.RATE
    )
    records_df = ingested_df.select("day", action_type.alias("status"), "seq").union(
        rejected_df.select(to_utc_date(F.col("ts")), "reason", "seq")
    )
    return records_df.groupBy("day", "status").agg(
        F.count("*").alias("records"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
