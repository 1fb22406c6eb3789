"""Account balances from transactions: JSON ``name``, ``amount`` and ``time``, keyed by customer."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retally.functions import json_fields
from retally.functions.clock import to_utc_date
from retally.functions.identity import record_digest
from retally.functions.numbers import INT32_MAX, INT32_MIN, wrap_to_int32
from retally.operators.payloads import MALFORMED, MISSING_FIELD, with_payload
from retally.operators.running import with_running_aggregates

# An account's count before its first transaction: n transactions are reported as n + 1.
INITIAL_COUNT = 1

STATUS_OK = "ok"
NULL_KEY = "null_key"
BALANCE_SCHEMA = "customer string, count bigint, balance bigint, time_ms bigint"
TRANSACTION_FIELDS = ["name", "amount", "time"]


def decode_transactions(log: DataFrame) -> DataFrame:
    """Add a ``status`` to each record, a ``reason`` if rejected, and typed fields if valid.

    The customer comes from the record key, not the payload's ``name``. Records with a null key or
    value are skipped rather than rejected. ``amount`` and ``time`` are parsed leniently.
    """
    status, *decoded_columns = _build_decoded_columns()
    return (
        with_payload(log, TRANSACTION_FIELDS)
        .select("*", status)
        .select(*log.columns, "status", *decoded_columns)
    )


@cache
def _build_decoded_columns() -> tuple[Column, ...]:
    name, amount, time = (F.col("payload")[field] for field in TRANSACTION_FIELDS)
    has_missing_field = json_fields.is_absent(amount) | json_fields.is_absent(time)
    validation_status = (
        F.when(F.col("key").isNull(), NULL_KEY)
        .when(has_missing_field, MISSING_FIELD)
        .otherwise(STATUS_OK)
    )
    status = F.col("status")
    fields = {
        "customer": F.col("key"),
        "name": F.when(
            ~json_fields.is_absent_or_null(name), json_fields.token_to_text(name)
        ),
        "amount": json_fields.coerce_to_integer(amount),
        "time_ms": json_fields.coerce_to_integer(time),
    }
    return (
        F.coalesce("unreadable", validation_status).alias("status"),
        F.when(status.isin(MALFORMED, MISSING_FIELD), status).alias("reason"),
        *[
            F.when(status == STATUS_OK, value).alias(column)
            for column, value in fields.items()
        ],
    )


def filter_valid_transactions(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded records that are valid transactions."""
    return decoded_df.filter(F.col("status") == STATUS_OK).select(
        "seq", "ts", "customer", "amount", "time_ms"
    )


def compute_balances(
    valid_df: DataFrame, initial_count: int = INITIAL_COUNT
) -> DataFrame:
    """Compute each customer's count, 64-bit balance and latest payload time (batch or streaming)."""
    return valid_df.groupBy("customer").agg(
        (F.count("*") + initial_count).alias("count"),
        F.sum("amount").alias("balance"),
        F.greatest(F.max("time_ms"), F.lit(0)).alias("time_ms"),
    )


def add_to_balances(
    deltas_df: DataFrame, opening_df: DataFrame, initial_count: int = INITIAL_COUNT
) -> DataFrame:
    """Return updated balances for the customers in ``deltas_df``, whose totals must start from 0.

    ``is_new`` flags customers with no row in ``opening_df``.
    """
    previous_df = opening_df.select(
        "customer", F.struct("count", "balance", "time_ms").alias("old")
    )
    return deltas_df.join(previous_df, "customer", "left").select(
        "customer",
        (F.col("count") + F.coalesce("old.count", F.lit(initial_count))).alias("count"),
        (F.col("balance") + F.coalesce("old.balance", F.lit(0))).alias("balance"),
        F.greatest("time_ms", "old.time_ms").alias("time_ms"),
        F.isnull("old").alias("is_new"),
    )


def compute_balance_history(
    valid_df: DataFrame,
    initial_count: int = INITIAL_COUNT,
    opening_df: DataFrame | None = None,
) -> DataFrame:
    """Return the :func:`compute_balances` totals after each transaction, from ``opening_df`` if given."""
    aggregates = {
        "count": (F.sum, F.lit(1).cast("bigint")),
        "balance": (F.sum, F.col("balance")),
        "time_ms": (F.max, F.greatest("time_ms", F.lit(0))),
    }
    transactions_df = valid_df.select(
        "seq", "customer", F.col("amount").alias("balance"), "time_ms"
    )
    initial_df = (
        None
        if opening_df is None
        else opening_df.withColumn("count", F.col("count") - initial_count)
    )
    count = (F.col("count") + initial_count).alias("count")
    history_df = with_running_aggregates(
        transactions_df, ["customer"], aggregates, carried=initial_df
    )
    return history_df.select("seq", "customer", count, "balance", "time_ms")


def status_json() -> Column:
    """Serialize a balance row to its published format: ``{"count":C,"balance":B,"time":T}``."""
    return F.to_json(F.struct("count", "balance", F.col("time_ms").alias("time")))


def parse_status_records(records_df: DataFrame) -> DataFrame:
    """Parse published status records into balance rows, keeping the raw JSON as ``status_json``."""
    status = F.from_json("value", "count bigint, balance bigint, time bigint")
    return records_df.withColumn("status", status).select(
        F.col("key").alias("customer"),
        "status.count",
        "status.balance",
        F.col("status.time").alias("time_ms"),
        F.col("value").alias("status_json"),
    )


def audit_overflows(valid_df: DataFrame) -> DataFrame:
    """Find customers whose running balance ever overflows int32, with their wrapped final balance."""
    aggregates = {"so_far": (F.sum, F.col("amount"))}
    history_df = with_running_aggregates(
        valid_df.select("seq", "customer", "amount"), ["customer"], aggregates
    )
    is_overflow = ~F.col("so_far").between(INT32_MIN, INT32_MAX)
    audit_df = history_df.groupBy("customer").agg(
        F.min(F.when(is_overflow, F.col("seq"))).alias("first_seq"),
        F.count_if(is_overflow).alias("statuses_outside"),
        F.sum("amount").alias("balance"),
    )
    overflowed_df = audit_df.filter(F.col("statuses_outside") > 0)
    return overflowed_df.withColumn("wrapped_balance", wrap_to_int32(F.col("balance")))


def audit_resends(decoded_df: DataFrame) -> DataFrame:
    """Find customers with duplicate transactions, with their balance before and after deduplication.

    Balances include every record in the log, even those that a client resent after a timeout.
    """
    send_counts_df = (
        decoded_df.filter(F.col("status") == STATUS_OK)
        .groupBy(record_digest(), "customer", "amount")
        .count()
    )
    audit_df = send_counts_df.groupBy("customer").agg(
        F.sum(F.col("count") - 1).alias("resends"),
        F.sum(F.col("amount") * F.col("count")).alias("balance"),
        F.sum("amount").alias("balance_without_resends"),
    )
    return audit_df.filter(F.col("resends") > 0)


def build_daily_statements(valid_df: DataFrame) -> DataFrame:
    """Compute the opening balance, inflows, outflows and closing balance per customer and UTC day."""
    daily_df = valid_df.groupBy("customer", to_utc_date(F.col("ts")).alias("day")).agg(
        F.count("*").alias("transactions"),
        F.sum(F.greatest("amount", F.lit(0))).alias("paid_in"),
        (-F.sum(F.least("amount", F.lit(0)))).alias("paid_out"),
    )
    net_amount = F.col("paid_in") - F.col("paid_out")
    closing_balance = F.sum(net_amount).over(
        Window.partitionBy("customer").orderBy("day")
    )
    opening_balance = (F.col("closing") - net_amount).alias("opening")
    return daily_df.withColumn("closing", closing_balance).select(
        "customer",
        "day",
        "transactions",
        opening_balance,
        "paid_in",
        "paid_out",
        "closing",
    )
