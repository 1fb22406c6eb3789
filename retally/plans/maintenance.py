"""Incremental maintenance of stored tables from a log.

Every write takes an ``increment_name``. A table applies each name only once, so merges are
idempotent and can safely be rerun if interrupted or scheduled twice.

A merge reads only the buckets that contain its keys. Choose ``num_buckets`` when creating the
table so that each bucket is at most a few hundred megabytes, and do not change it afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.functions.clock import DAY_MS
from retally.operators.changelog import get_latest_records
from retally.plans import accounts, rating_history
from retally.plans.ratings import USER_BOOK_KEY
from retally.scratch import materialize, short_lived_tables
from retally.sources.tables import KeyedTable, bucket_by_hash

NUM_BUCKETS = 32


def open_ratings_table(
    spark: SparkSession, path: str, num_buckets: int = NUM_BUCKETS
) -> KeyedTable:
    """Open the table holding the latest action for each user-book pair.

    Deletes are kept as tombstones (null rating) so that older actions cannot restore a rating.
    ``replaced_points`` is the pair's value before the increment that wrote the row, and ``rated``
    is whether that increment contained any rating for the pair, live or not.
    """
    schema = (
        "user_id string, book_id string, seq bigint, rating string, points bigint, "
        "replaced_points bigint, rated boolean"
    )
    return KeyedTable(
        spark, path, schema, USER_BOOK_KEY, bucket_by_hash("user_id", num_buckets)
    )


def merge_ratings(table: KeyedTable, valid_df: DataFrame, increment_name: str) -> None:
    """Upsert actions into an :func:`open_ratings_table` table. Increments may arrive out of order."""
    if table.has(increment_name):
        return
    action = F.struct("seq", "rating", "points")
    with short_lived_tables():
        incoming_df = valid_df.groupBy(*USER_BOOK_KEY).agg(
            F.max(action).alias("new"), (F.count("points") > 0).alias("rated")
        )
        incoming_df = materialize(incoming_df)
        existing_df = table.read(matching=incoming_df.select(USER_BOOK_KEY)).select(
            *USER_BOOK_KEY, action.alias("old")
        )
        merged_df = incoming_df.join(existing_df, USER_BOOK_KEY, "left").withColumn(
            "last", F.greatest("new", "old")
        )
        replaced_points = F.col("old.points").alias("replaced_points")
        table.upsert(
            merged_df.select(*USER_BOOK_KEY, "last.*", replaced_points, "rated"),
            increment_name,
        )


def open_statistics_table(
    spark: SparkSession, path: str, group_key: str, num_buckets: int = NUM_BUCKETS
) -> KeyedTable:
    """Open the table of the current and previous count and sum of live points per ``group_key``."""
    schema = f"{group_key} string, count bigint, sum bigint, old_count bigint, old_sum bigint"
    return KeyedTable(
        spark, path, schema, [group_key], bucket_by_hash(group_key, num_buckets)
    )


def merge_statistics(
    table: KeyedTable, ratings_table: KeyedTable, increment_name: str
) -> None:
    """Apply an increment's changes in ``ratings_table`` to an :func:`open_statistics_table` table.

    Only new groups and groups whose count or sum changes are written.
    """
    if table.has(increment_name):
        return
    if not ratings_table.has(increment_name):
        raise ValueError(
            f"merge increment {increment_name!r} into the ratings before the statistics"
        )
    count_delta, sum_delta = rating_history.compute_count_and_sum_deltas(
        F.col("replaced_points"), F.col("points")
    )
    changes_df = ratings_table.written_by(increment_name).filter(
        F.col("rated") | F.col("replaced_points").isNotNull()
    )
    with short_lived_tables():
        deltas_df = changes_df.groupBy(*table.keys).agg(
            F.sum(count_delta).alias("count"), F.sum(sum_delta).alias("sum")
        )
        deltas_df = materialize(deltas_df)
        existing_df = table.read(matching=deltas_df.select(table.keys)).select(
            *table.keys,
            F.col("count").alias("old_count"),
            F.col("sum").alias("old_sum"),
        )
        is_changed = (
            F.col("old_count").isNull() | (F.col("count") != 0) | (F.col("sum") != 0)
        )
        updated_totals = {
            metric: F.col(metric) + F.coalesce(f"old_{metric}", F.lit(0))
            for metric in ("count", "sum")
        }
        table.upsert(
            deltas_df.join(existing_df, table.keys, "left")
            .filter(is_changed)
            .withColumns(updated_totals),
            increment_name,
        )


def open_balances_table(
    spark: SparkSession, path: str, num_buckets: int = NUM_BUCKETS
) -> KeyedTable:
    """Open the balances table, which records the last increment to write each row and if it was an insert."""
    schema = f"{accounts.BALANCE_SCHEMA}, is_new boolean, increment string"
    return KeyedTable(
        spark, path, schema, ["customer"], bucket_by_hash("customer", num_buckets)
    )


def merge_balances(
    table: KeyedTable,
    valid_df: DataFrame,
    increment_name: str,
    initial_count: int = accounts.INITIAL_COUNT,
) -> None:
    """Merge transactions into an :func:`open_balances_table` table. Increments must not overlap."""
    if table.has(increment_name):
        return
    with short_lived_tables():
        deltas_df = materialize(accounts.compute_balances(valid_df, initial_count=0))
        merged_df = accounts.add_to_balances(
            deltas_df, table.read(matching=deltas_df.select("customer")), initial_count
        )
        table.upsert(
            merged_df.withColumn("increment", F.lit(increment_name)), increment_name
        )


def read_balance_changes(table: KeyedTable, increment_name: str) -> DataFrame:
    """Read all balances with their change type for ``increment_name``, which must be the latest increment."""
    change_type = (
        F.when(F.col("increment") != increment_name, "unchanged")
        .when(F.col("is_new"), "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        "customer", "count", "balance", "time_ms", change_type.alias("change")
    )


def open_compacted_changelog_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the compacted rating changelog, which has at most one record per user-book pair."""
    schema = (
        "user_id string, book_id string, seq bigint, ts timestamp, record_value string"
    )
    return KeyedTable(spark, path, schema, USER_BOOK_KEY)


def compact_changelog(
    table: KeyedTable,
    changelog_df: DataFrame,
    increment_name: str,
    tombstone_retention_ms: int = DAY_MS,
) -> None:
    """Store the latest record per user-book pair, dropping expired tombstones.

    Tombstones are kept for ``tombstone_retention_ms`` so that every consumer has time to see them.
    The table is replaced atomically, so ``changelog_df`` may read from ``table`` itself.
    """
    max_ts_us = changelog_df.agg(F.max(F.unix_micros("ts"))).first()[0] or 0
    is_within_retention = (
        F.unix_micros("ts") >= max_ts_us - tombstone_retention_ms * 1000
    )
    latest_df = get_latest_records(
        changelog_df.select(table.schema.names), USER_BOOK_KEY
    )
    table.replace(
        latest_df.filter(F.col("record_value").isNotNull() | is_within_retention),
        increment_name,
    )


def open_versions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the rating history table, which stores each version with its validity range (SCD Type 2)."""
    schema = "from_seq bigint, user_id string, book_id string, rating string, to_seq bigint, state string"
    return KeyedTable(spark, path, schema, ["from_seq"])
