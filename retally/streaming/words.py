"""Streaming word count and frequent word jobs over lines of text."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.functions.numbers import to_big_endian
from retally.functions.text import words
from retally.operators.frequent import SUMMARY_SCHEMA, merge_into_summary
from retally.plans.words import decode_lines, count_words
from retally.sources.commits import format_batch_name
from retally.sources.tables import KeyedTable
from retally.sources.topics import FolderTopics
from retally.streaming import topics
from retally.streaming.job import Job
from retally.streaming.locations import Output, Source, open_source
from retally.streaming.records import (
    read_json_topic,
    build_reject_records,
    to_json_records,
    to_topic_records,
)


def word_count_job(
    spark: SparkSession,
    source: Source,
    output: Output,
    state: str,
    strict: bool = False,
) -> Job:
    """Publish each word's running count as 8 big-endian bytes, once per batch that changes it."""
    job = Job(spark, output, state)
    batch_counts = job.stage(
        "words",
        decode_lines(open_source(spark, source)),
        keep=lambda lines: count_words(lines.filter(F.col("reason").isNull())),
        publish=lambda lines: build_reject_records(lines, topics.WORD_REJECTS),
        strict=strict,
    )
    running_counts = batch_counts.groupBy("word").agg(
        to_big_endian(F.sum("count")).alias("bytes")
    )
    job.publish(
        "counts", to_topic_records(running_counts, topics.WORD_COUNTS, "word", "bytes")
    )
    return job


def frequent_words_job(
    spark: SparkSession,
    source: Source,
    output: Output,
    state: str,
    share: float = 0.001,
) -> Job:
    """Publish the words with a relative frequency of at least ``share``, using fixed-size state.

    Words with a frequency below ``share / 2`` are never included. Counts are underestimated by at
    most ``share / 4`` of the total word count.
    """
    job = Job(spark, output, state)
    summary_table = KeyedTable(
        spark, (job.state / "summary").path, SUMMARY_SCHEMA, ["item"]
    )

    def update_summary(batch: DataFrame, batch_id: int) -> None:
        merged_summary = merge_into_summary(
            summary_table.read(), batch, size=ceil(4 / share)
        )
        summary_table.replace(merged_summary, format_batch_name(batch_id))
        summary_table.discard_superseded()
        entry = F.struct("estimate", F.col("item").alias("word"))
        frequent_entry = F.when(F.col("estimate") >= F.col("total") * share / 2, entry)
        frequent_words = summary_table.read().agg(
            F.lit("frequent").alias("list"),
            F.max("total").alias("total"),
            F.sort_array(F.collect_list(frequent_entry), asc=False).alias("words"),
        )
        job.output.publish(
            to_json_records(frequent_words, topics.FREQUENT_WORDS, "list"), batch_id
        )

    job.each_batch(
        "summary",
        open_source(spark, source).select(words(F.col("value"))),
        update_summary,
    )
    return job


def read_frequent_words(output: FolderTopics) -> DataFrame:
    """Return the latest list published by :func:`frequent_words_job`, with one row per word."""
    value_schema = "total bigint, words array<struct<word string, estimate bigint>>"
    frequent_words = read_json_topic(
        output, topics.FREQUENT_WORDS, "list", value_schema
    )
    return frequent_words.select(F.inline("words"), "total")
