"""Output topics stored as Parquet folders."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retally.operators.changelog import get_latest_records
from retally.sources.commits import AppendOnlyTable, format_batch_name, staging_folder
from retally.sources.files import Folder

TEXT_RECORD_SCHEMA = "key string, value string"
BINARY_RECORD_SCHEMA = "key string, value binary"


def get_current_query_id(spark: SparkSession) -> str | None:
    """Return the ID of the streaming query whose batch this thread is processing, if any."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


class FolderTopics:
    """A file-based sink with one subfolder per topic and one commit per batch that wrote to the topic."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def publish(self, records_df: DataFrame, batch_id: int) -> list[Folder]:
        """Append each record exactly once to the topic named in its ``topic`` column.

        All topics are written in one pass. If the batch is retried after a failure, topics that
        already committed it are skipped. Returns the commits created by this call.
        """
        # The query ID is stable across restarts, so it distinguishes a retry from another job's batch.
        writer_marker = f"_written-by-{get_current_query_id(self.spark) or 'batch'}"
        batch_df = records_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        new_commits = []
        with staging_folder(self.root) as staging:
            batch_df.write.partitionBy("topic").parquet(staging.path)
            for partition in staging.names():
                commit = (
                    self.root
                    / unquote(partition.removeprefix("topic="))
                    / format_batch_name(batch_id)
                )
                if not commit.exists():
                    (staging / partition / writer_marker).create()
                    (staging / partition).move_to(commit)
                    new_commits.append(commit)
                elif not (commit / writer_marker).exists():
                    raise FileExistsError(
                        f"{commit.path} was written by a job with another state"
                    )
        return new_commits

    def topic(
        self, name: str, schema: StructType | str = TEXT_RECORD_SCHEMA
    ) -> AppendOnlyTable:
        """Return a topic's full history as a table for batch or streaming reads."""
        return AppendOnlyTable(self.spark, (self.root / name).path, schema)

    def last_records(
        self,
        name: str,
        schema: str = TEXT_RECORD_SCHEMA,
        keys: Sequence[str] = ("key",),
    ) -> DataFrame:
        """Return the topic's latest record for each key, excluding tombstones (null values)."""
        topic_table = self.topic(name, f"{schema}, batch_id bigint")
        commit_names = topic_table.names()
        records_df = topic_table.read(commit_names)
        if len(commit_names) > 1:
            records_df = get_latest_records(records_df, keys, order="batch_id")
        return records_df.filter(F.col("value").isNotNull()).drop("batch_id")
