"""Word count queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.functions.numbers import from_big_endian
from retally.plans import words
from retally.queries import datasets
from retally.queries.datasets import DOCUMENTS, TEXT_LINES
from retally.sources.topics import BINARY_RECORD_SCHEMA
from retally.streaming import topics
from retally.streaming import words as jobs


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill word counts from an archive of documents."""
    path = datasets.get_dataset_path(data_dir, DOCUMENTS)
    documents_df = spark.read.schema("doc_id bigint, text string").parquet(path)
    return words.count_words(documents_df, "text")


def word_count_coalesced_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates a word count would publish if flushed every 30 seconds of stream time."""
    return words.build_coalesced_updates(datasets.log(spark, data_dir, TEXT_LINES))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming word count and return each word's latest count and its published bytes."""
    output = datasets.run_job(jobs.word_count_job, spark, data_dir, TEXT_LINES)
    return output.last_records(topics.WORD_COUNTS, BINARY_RECORD_SCHEMA).select(
        F.col("key").alias("word"),
        from_big_endian(F.col("value")).alias("count"),
        F.hex("value").alias("value_hex"),
    )


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the text through a fixed-size sketch and return the words with a frequency above 0.1%."""
    output = datasets.run_job(jobs.frequent_words_job, spark, data_dir, TEXT_LINES)
    return jobs.read_frequent_words(output)
