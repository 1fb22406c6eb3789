"""Read logs from and publish topics to a message broker using Spark's ``kafka`` connector.

The connector is not part of PySpark; add the ``spark-sql-kafka-0-10`` package to the session.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_BY_TIME = ("ts", "partition", "offset")
"""Ordering for any topic. Matches arrival order if the broker uses log-append timestamps."""

ORDER_BY_OFFSET = ("offset", "partition")
"""Ordering for topics partitioned by user and book, or by user."""

_MESSAGE_COLUMNS = ("topic", "key", "value")
# Cap the micro-batch size so that a failure reprocesses one batch rather than the whole backlog.
_BATCH_MESSAGES_PER_CORE = 1_000_000


class Broker:
    """A Kafka cluster. ``options``, such as credentials or rate limits, are passed to the connector."""

    connector = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def subscribe(
        self, topic: str, order_by: Sequence[str] = ORDER_BY_TIME
    ) -> DataFrame:
        """Stream a topic as log records, starting from the earliest offset or the job's checkpoint."""
        max_offsets = (
            _BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        options = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(max_offsets),
        }
        return to_log_records(
            self.load(options | self.options).withColumnRenamed("timestamp", "ts"),
            order_by,
        )

    def publish(self, records_df: DataFrame, batch_id: int) -> None:
        """Send each record to the topic named in its ``topic`` column.

        Delivery is at-least-once: a retried batch is sent again. Jobs publish absolute values by
        key, so updates are idempotent, and the ``batch_id`` header identifies duplicates.
        """
        options = {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }
        batch_df = _repartition_and_sort_by_key(records_df).withColumn(
            "batch_id", F.lit(batch_id)
        )
        self.save(to_broker_messages(batch_df), options)

    def load(self, options: Mapping[str, str]) -> DataFrame:
        """Read a stream of messages from the connector."""
        return self.spark.readStream.format(self.connector).options(**options).load()

    def save(self, messages_df: DataFrame, options: Mapping[str, str]) -> None:
        """Write messages through the connector."""
        messages_df.write.format(self.connector).options(**options).mode(
            "append"
        ).save()


def to_log_records(
    messages_df: DataFrame, order_by: Sequence[str] = ORDER_BY_TIME
) -> DataFrame:
    """Convert messages to log records, using a struct of the ``order_by`` columns as ``seq``.

    Offsets are only ordered within a partition. ``seq`` is derived from the message alone, so the
    ordering never depends on micro-batch boundaries.
    """
    string_columns = [F.col(name).cast("string") for name in ("key", "value")]
    return messages_df.select(F.struct(*order_by).alias("seq"), "ts", *string_columns)


def to_broker_messages(records_df: DataFrame) -> DataFrame:
    """Convert records to the connector's schema. Null values stay null; extra columns become headers."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in records_df.columns
        if name not in _MESSAGE_COLUMNS
    ]
    return records_df.select(
        "topic",
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
        F.array(*headers)
        .cast("array<struct<key:string,value:binary>>")
        .alias("headers"),
    )


def _repartition_and_sort_by_key(records_df: DataFrame) -> DataFrame:
    """Repartition by key and sort by ``seq``, since consumers only see the order records were sent in.

    Records without ``seq`` are aggregates with one row per key and are returned unchanged. Rejects
    and records with a null key need no ordering, so they are spread across all partitions.
    """
    if "seq" not in records_df.columns:
        return records_df
    key = (
        F.when(F.isnull("reason"), F.col("key"))
        if "reason" in records_df.columns
        else F.col("key")
    )
    partition_key = F.coalesce(key, F.col("seq").cast("string"))
    return records_df.repartition(partition_key).sortWithinPartitions("seq")
