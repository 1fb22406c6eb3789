"""Tests for Kafka-backed jobs, with the connector replaced by a fake that has the same columns."""

import struct
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from retally.session import default_settings
from retally.sources.broker import ORDER_BY_OFFSET, ORDER_BY_TIME, Broker
from retally.streaming import topics
from retally.streaming.accounts import relay_job
from retally.streaming.applications import build_broker_job
from retally.streaming.locations import open_output, open_source
from tests.support import (
    EPOCH,
    make_action,
    append_file,
    make_payment,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("two_partitions")

MESSAGE_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


class FakeBroker(Broker):
    """Reads messages from local directories and records produced messages. The address is a placeholder."""

    def __init__(self, spark, home):
        super().__init__(spark, "broker.invalid:9092")
        self.home = home
        self.sent = defaultdict(list)
        self.options_seen = {}

    def load(self, options):
        self.options_seen.update(options)
        return self.spark.readStream.schema(MESSAGE_SCHEMA).parquet(
            str(self.home / options["subscribe"])
        )

    def save(self, messages, options):
        self.options_seen.update(options)
        for message in messages.collect():
            self.sent[message.topic].append(message)

    def run(self, application_id, topic, *messages, order=ORDER_BY_TIME):
        """Append (partition, offset, key, value[, epoch_seconds]) messages and run the job to consume them."""
        rows = [
            (
                key,
                value,
                partition,
                offset,
                EPOCH + timedelta(seconds=sum(epoch_seconds)),
            )
            for partition, offset, key, value, *epoch_seconds in messages
        ]
        append_file(self.home / topic, rows, MESSAGE_SCHEMA)
        build_broker_job(self, application_id, str(self.home / "state"), order).drain()

    def last(self, topic):
        return {message.key.decode(): message.value for message in self.sent[topic]}


@pytest.fixture
def broker(spark, tmp_path):
    return FakeBroker(spark, tmp_path)


@pytest.mark.parametrize(
    "cuts", [[slice(6)], [slice(4, 6), slice(2), slice(2, 4)]], ids=["one", "three"]
)
def test_message_ordering_is_independent_of_batch_boundaries(broker, cuts):
    messages = [
        (0, 900, None, b"ann,blue", 1),
        (0, 901, None, b"bo,green", 4),
        (1, 0, None, b"ann,red", 2),
        (1, 1, None, b"cy,blue", 5),
        (2, 2**33, None, b"bo,blue", 3),
        (2, 2**33 + 1, None, b"cy,red", 5),
    ]
    for batch_slice in cuts:
        broker.run("favourite-colour", topics.COLOUR_LINES, *messages[batch_slice])
    counts = {
        colour: int.from_bytes(raw)
        for colour, raw in broker.last(topics.COLOUR_COUNTS).items()
    }
    assert counts == {"red": 2, "green": 1, "blue": 0}


def test_order_by_offset_ignores_producer_timestamps(broker):
    messages = (0, 1, None, b"ann,blue", 9), (0, 2, None, b"ann,red", 1)
    broker.run(
        "favourite-colour", topics.COLOUR_LINES, *messages, order=ORDER_BY_OFFSET
    )
    assert broker.last(topics.COLOUR_COUNTS) == {
        "red": struct.pack(">q", 1),
        "blue": bytes(8),
    }


def test_relay_publishes_each_transaction_once(spark, broker, tmp_path):
    for records in (
        [make_payment(2, "ann", 6), make_payment(1, "ann", 5)],
        [],
        [make_payment(3, "ann", 7)],
    ):
        append_file(tmp_path / "log", records)
        relay_job(spark, str(tmp_path / "log"), broker, str(tmp_path / "relay")).drain()
    expected = [
        (b"ann", make_payment(0, "ann", amount)[-1].encode()) for amount in (5, 6, 7)
    ]
    assert [
        (message.key, message.value) for message in broker.sent[topics.TRANSACTIONS]
    ] == expected


def test_later_message_takes_precedence_over_higher_offset_in_another_partition(broker):
    def make_payload(rating):
        return make_action(0, "ann", "a", rating)[-1].encode()

    broker.run(
        "rating-stats",
        topics.RATING_ACTIONS,
        (0, 901, None, make_payload(5)),
        (0, 900, None, make_payload(2)),
    )
    assert broker.last(topics.USER_SUMS) == {"ann": b"5"}
    broker.run(
        "rating-stats",
        topics.RATING_ACTIONS,
        (1, 0, None, make_payload(None), 1),
        (1, 1, b"k", b"{", 1),
    )
    assert broker.last(topics.DISTRIBUTION) == {"2": b"0", "5": b"0"}
    assert broker.last(topics.RATING_CHANGELOG) == {"ann-a": None}
    assert len(broker.sent[topics.RATING_CHANGELOG]) == 3

    (rejected,) = broker.sent[topics.RATING_REJECTS]
    assert (rejected.key, rejected.value, dict(rejected.headers)["reason"]) == (
        b"k",
        b"{",
        b"malformed",
    )
    assert (
        dict(broker.sent[topics.WINDOWED_COUNTS][0].headers)["window_start_ms"] == b"0"
    )


def test_changelog_records_are_published_in_order_per_key(broker):
    messages = [
        (0, offset, None, b"ann,red" if offset == 30 else b"ann,blue")
        for offset in range(31)
    ]
    broker.run("favourite-colour", topics.COLOUR_LINES, *reversed(messages))
    assert broker.last(topics.COLOUR_UPDATES) == {"ann": b"red"}
    assert broker.last(topics.COLOUR_COUNTS) == {
        "red": struct.pack(">q", 1),
        "blue": bytes(8),
    }


def test_rejects_for_a_hot_key_are_spread_across_tasks(spark, broker, monkeypatch):
    partition_ids = []
    monkeypatch.setattr(
        broker,
        "save",
        lambda messages, _: partition_ids.extend(
            collect_sorted_rows(messages, F.spark_partition_id())
        ),
    )
    rejects = spark.range(100).selectExpr(
        "'rejects' topic", "'hot' key", "'{' value", "id seq", "'malformed' reason"
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        broker.publish(rejects, batch_id=0)
    assert set(partition_ids) == {(0,), (1,)}


def test_jobs_start_at_earliest_offset_and_resume_by_application_id(spark, broker):
    value = make_payment(0, "ann", 5, 9)[-1].encode()
    broker.run("account-balance", topics.TRANSACTIONS, (0, 0, b"ann", value))
    broker.run("account-balance", topics.TRANSACTIONS, (0, 1, b"ann", value))
    assert broker.last(topics.ACCOUNT_STATUS) == {
        "ann": b'{"count":3,"balance":10,"time":9}'
    }
    assert broker.options_seen == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": topics.TRANSACTIONS,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(1_000_000 * spark.sparkContext.defaultParallelism),
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }


def test_parses_and_validates_kafka_urls(spark):
    assert open_output(spark, "kafka://a:1,b:2").options == {
        "kafka.bootstrap.servers": "a:1,b:2"
    }
    with pytest.raises(ValueError, match="names no topic"):
        open_source(spark, "kafka://a:1")
