"""Queries for account transactions and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retally.plans import (
    accounts,
    anomalies,
    estimates,
    maintenance,
    outbox,
    overdrafts,
)
from retally.queries import datasets
from retally.queries.datasets import (
    ACCOUNT_TRANSACTIONS,
    CARD_TRANSACTIONS,
    TRANSACTION_SENDS,
    load_valid_transactions,
)
from retally.scratch import make_scratch_path
from retally.sources import replay
from retally.sources.topics import FolderTopics
from retally.streaming import accounts as jobs
from retally.streaming import topics


def transactions_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record's status, with typed fields for the valid records."""
    decoded_df = datasets.load_decoded_transactions(spark, data_dir)
    return decoded_df.select("seq", "status", "customer", "name", "amount", "time_ms")


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each customer's count, balance and latest time from the full log."""
    return accounts.compute_balances(load_valid_transactions(spark, data_dir))


def account_balances_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's running count, balance and latest time after each transaction."""
    return accounts.compute_balance_history(load_valid_transactions(spark, data_dir))


def account_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose balance would overflow in a consumer that uses 32-bit integers."""
    return accounts.audit_overflows(load_valid_transactions(spark, data_dir))


def account_resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with duplicate (resent) transactions, and their deduplicated balances."""
    return accounts.audit_resends(datasets.load_decoded_transactions(spark, data_dir))


def account_daily_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a statement for each customer and day with at least one transaction."""
    return accounts.build_daily_statements(load_valid_transactions(spark, data_dir))


def account_guarded_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balances, declining any withdrawal that would overdraw the account."""
    return overdrafts.compute_balances_without_overdraft(
        load_valid_transactions(spark, data_dir)
    )


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, quartiles and tail quantiles of transaction amounts."""
    return estimates.estimate_daily_amount_quantiles(
        load_valid_transactions(spark, data_dir)
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction by how anomalous its amount, sign, hour and velocity are for the customer."""
    return anomalies.score_transactions(load_valid_transactions(spark, data_dir))


def card_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card payment by its deviation from the customer's typical behavior."""
    decoded_df = accounts.decode_transactions(
        datasets.log(spark, data_dir, CARD_TRANSACTIONS)
    )
    return anomalies.score_transactions(accounts.filter_valid_transactions(decoded_df))


def account_balances_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill balances before the last day, upsert the last day, and return each row's change type."""
    table = maintenance.open_balances_table(spark, make_scratch_path(spark, "balances"))
    is_last_day = replay.build_last_day_predicate(
        datasets.log(spark, data_dir, ACCOUNT_TRANSACTIONS)
    )
    valid_df = load_valid_transactions(spark, data_dir)
    maintenance.merge_balances(table, valid_df.filter(~is_last_day), "base")
    maintenance.merge_balances(table, valid_df.filter(is_last_day), "last-day")
    return maintenance.read_balance_changes(table, "last-day")


def account_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming balance job and return each customer's latest published status."""
    output = datasets.run_job(
        jobs.account_balance_job, spark, data_dir, ACCOUNT_TRANSACTIONS
    )
    return accounts.parse_status_records(output.last_records(topics.ACCOUNT_STATUS))


def account_status_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in order through the status feed job and return all published records."""
    log = datasets.log(spark, data_dir, ACCOUNT_TRANSACTIONS)
    batch_predicates = replay.build_range_predicates(
        log, "seq", datasets.NUM_REPLAY_SPLITS
    )
    output = datasets.replay_job(jobs.status_feed_job, log, batch_predicates)
    feed_topic = output.topic(
        topics.ACCOUNT_FEED, "seq bigint, key string, value string"
    )
    return feed_topic.read().toDF("seq", "customer", "status_json")


def transaction_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending sends to a new log and return its records."""
    log_path = make_scratch_path(spark, "transactions")
    outbox.publish_transactions(
        spark, datasets.get_dataset_path(data_dir, TRANSACTION_SENDS), log_path
    )
    records_df = (
        outbox.open_transaction_log(spark, log_path)
        .read()
        .select("send_id", "key", "value")
    )
    return records_df.toDF("send_id", "record_key", "record_value")


def publish_and_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume a copy of the log, publish the pending sends to it, resume the job, and return the balances."""
    base_dir = make_scratch_path(spark, "accounts")
    log_path = f"{base_dir}/log"
    output_path = f"{base_dir}/output"
    state_path = f"{base_dir}/state"
    existing_df = datasets.log(spark, data_dir, ACCOUNT_TRANSACTIONS)
    outbox.open_transaction_log(spark, log_path).commit(existing_df, "existing")
    jobs.account_balance_job(spark, log_path, output_path, state_path).drain()
    outbox.publish_transactions(
        spark, datasets.get_dataset_path(data_dir, TRANSACTION_SENDS), log_path
    )
    jobs.account_balance_job(spark, log_path, output_path, state_path).drain()
    statuses_df = FolderTopics(spark, output_path).last_records(topics.ACCOUNT_STATUS)
    return accounts.parse_status_records(statuses_df).drop("status_json")
