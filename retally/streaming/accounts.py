"""Streaming jobs for account transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.plans import accounts
from retally.streaming import topics
from retally.streaming.job import Job
from retally.streaming.locations import Output, Source, open_source
from retally.streaming.memory import KeyedState
from retally.streaming.records import (
    drop_raw_values_if_valid,
    build_reject_records,
    to_topic_records,
)


def account_balance_job(
    spark: SparkSession,
    source: Source,
    output: Output,
    state: str,
    strict: bool = False,
    initial_count: int = accounts.INITIAL_COUNT,
) -> Job:
    """Publish the JSON status of each customer updated in a batch.

    Each record is counted exactly once: a retried batch starts from the same state as the first
    attempt, and its output is committed under the batch ID.
    """
    job = Job(spark, output, state)
    decoded_df = accounts.decode_transactions(open_source(spark, source))
    batch_totals_df = job.stage(
        "transactions",
        drop_raw_values_if_valid(decoded_df).drop("name"),
        keep=lambda batch_df: accounts.compute_balances(
            accounts.filter_valid_transactions(batch_df), initial_count=0
        ),
        publish=lambda batch_df: build_reject_records(batch_df, topics.ACCOUNT_REJECTS),
        strict=strict,
    )
    balances_df = batch_totals_df.groupBy("customer").agg(
        (F.sum("count") + initial_count).alias("count"),
        F.sum("balance").alias("balance"),
        F.max("time_ms").alias("time_ms"),
    )
    job.publish(
        "balances",
        to_topic_records(
            balances_df, topics.ACCOUNT_STATUS, "customer", accounts.status_json()
        ),
    )
    return job


def status_feed_job(
    spark: SparkSession,
    source: Source,
    output: Output,
    state: str,
    initial_count: int = accounts.INITIAL_COUNT,
) -> Job:
    """Publish one JSON status per transaction, with its ``seq``.

    Each customer's transactions must arrive in order across batches. A batch that would change
    previously published history fails without publishing anything.
    """
    job = Job(spark, output, state)
    valid_df = accounts.filter_valid_transactions(
        accounts.decode_transactions(open_source(spark, source, in_order=True))
    )
    seq_type = valid_df.schema["seq"].dataType.simpleString()
    balance_state = KeyedState(
        job, "balances", f"{accounts.BALANCE_SCHEMA}, last_seq {seq_type}", ["customer"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = job.store(batch_df)
        new_df = batch_df.filter(F.isnotnull("seq"))
        state_df = batch_df.filter(F.isnull("seq"))
        if new_df.isEmpty():
            return
        _raise_on_out_of_order(batch_df)
        statuses_df = accounts.compute_balance_history(new_df, initial_count, state_df)
        feed_df = to_topic_records(
            statuses_df, topics.ACCOUNT_FEED, "customer", accounts.status_json(), "seq"
        )
        job.output.publish(feed_df, batch_id)
        deltas_df = accounts.compute_balances(new_df, initial_count=0)
        last_seq_df = new_df.groupBy("customer").agg(F.max("seq").alias("last_seq"))
        balance_state.remember(
            accounts.add_to_balances(deltas_df, state_df, initial_count).join(
                last_seq_df, "customer"
            ),
            batch_id,
        )

    job.each_batch(
        "feed",
        balance_state.beside(job.stage("transactions", valid_df.drop("ts"))),
        process_batch,
    )
    return job


def relay_job(spark: SparkSession, source: Source, output: Output, state: str) -> Job:
    """Forward a log of published transactions to the topic that the balance job subscribes to.

    A broker may receive a batch twice after a failure; the ``seq`` header identifies duplicates.
    """
    job = Job(spark, output, state)
    log_df = open_source(spark, source, in_order=True)
    job.publish(
        "relay",
        to_topic_records(log_df, topics.TRANSACTIONS, "key", "value", "seq", "ts"),
    )
    return job


def _raise_on_out_of_order(batch_df: DataFrame) -> None:
    seq_bounds_df = batch_df.groupBy("customer").agg(
        F.min("seq").alias("seq"), F.max("last_seq").alias("last_seq")
    )
    late_row = (
        seq_bounds_df.filter(F.col("seq") <= F.col("last_seq")).orderBy("seq").first()
    )
    if late_row is not None:
        raise ValueError(
            f"seq {late_row.seq} of {late_row.customer!r} arrived after seq {late_row.last_seq} was published"
        )
