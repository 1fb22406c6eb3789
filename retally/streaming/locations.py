"""Resolve the sources and sinks of streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from retally.sources.broker import ORDER_BY_TIME, Broker
from retally.sources.logs import stream_log
from retally.sources.topics import FolderTopics


class Input(NamedTuple):
    """A source ``location`` with Spark reader ``options`` and, for a topic, the message ``order``."""

    location: str
    options: Mapping[str, str] | None = None
    order: Sequence[str] = ORDER_BY_TIME


Source = str | Input | DataFrame
"""A Parquet log path, a topic URI (``kafka://servers/topic``), or a stream with the log schema."""

Output = str | FolderTopics | Broker
"""A directory for file-based topics, a broker URI (``kafka://servers``), or an open instance of either."""

_BROKER_SCHEME = "kafka://"


def open_source(
    spark: SparkSession, source: Source, in_order: bool = False
) -> DataFrame:
    """Open ``source`` as a stream of log records.

    A backlog is read in bounded batches. However, files written together have no defined order, so
    with ``in_order`` all pending files are read in one batch, unless the reader options override this.
    """
    if isinstance(source, DataFrame):
        return source
    location, options, order = Input(source) if isinstance(source, str) else source
    if location.startswith(_BROKER_SCHEME):
        servers, _, topic = location.removeprefix(_BROKER_SCHEME).partition("/")
        if not topic:
            raise ValueError(f"{location} names no topic")
        return Broker(spark, servers, options).subscribe(topic, order)
    return stream_log(spark, location, options, bounded=not in_order)


def open_output(
    spark: SparkSession, output: Output, options: Mapping[str, str] | None = None
) -> FolderTopics | Broker:
    """Open ``output`` as a sink. For a broker, ``options`` are passed to the Kafka connector."""
    if not isinstance(output, str):
        return output
    if output.startswith(_BROKER_SCHEME):
        return Broker(spark, output.removeprefix(_BROKER_SCHEME).rstrip("/"), options)
    return FolderTopics(spark, output)
