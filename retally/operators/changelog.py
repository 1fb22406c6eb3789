"""Operators for changelog-backed tables.

Each changelog record upserts its key's value, a null value is a tombstone that deletes the key, and
a unique order column sequences the records. A value is *live* until a later record has the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retally.functions.numbers import safe_divide
from retally.operators.running import with_running_aggregates, with_previous
from retally.scratch import table_chain


def get_latest_records(
    changelog: DataFrame, keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Return the latest record per key, including tombstones. Rows are pre-aggregated before the shuffle."""
    value_columns = [name for name in changelog.columns if name not in (*keys, order)]
    latest_values = [F.max_by(name, order).alias(name) for name in value_columns]
    return (
        changelog.groupBy(*keys)
        .agg(F.max(order).alias(order), *latest_values)
        .select(changelog.columns)
    )


def get_live_rows(
    changelog: DataFrame, keys: Sequence[str], value: str, order: str = "seq"
) -> DataFrame:
    """Return the current snapshot: the latest record per key, excluding deleted keys."""
    return get_latest_records(changelog, keys, order).filter(F.col(value).isNotNull())


def count_live_values(
    changelog: DataFrame, keys: Sequence[str], value: str, order: str = "seq"
) -> DataFrame:
    """Return the ``count`` of keys currently holding each value ever seen, which may be 0."""
    # Spark uses hash aggregation for numbers but sort aggregation for strings, so track each value's 128-bit hash.
    hash_columns = {
        f"_half_{seed}": F.when(F.isnotnull(value), F.xxhash64(F.lit(seed), value))
        for seed in (0, 1)
    }
    # Grouping sets yield both the latest value per key and the distinct values in a single scan.
    grouped = changelog.withColumns(hash_columns).groupingSets(
        [list(keys), [value]], *keys, value
    )
    latest = grouped.agg(
        *[F.max_by(name, order).alias(name) for name in hash_columns],
        F.grouping(value).alias("_is_key"),
    )
    counts = latest.groupBy(*hash_columns).agg(
        F.collect_set(value).alias(value), F.sum("_is_key").alias("count")
    )
    return counts.select(F.explode(value).alias(value), "count")


def aggregate_live_values(
    changelog: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[str],
    value: str,
    order: str = "seq",
) -> DataFrame:
    """Compute the ``count``, ``sum`` and ``average`` of live values per ``group_by``, a subset of ``keys``.

    Groups whose values were all deleted are returned with zeros; groups that never had any are omitted.
    """
    per_key = changelog.groupBy(*keys).agg(
        F.max_by(value, order).alias("_live"), F.count(value).alias("_ever")
    )
    totals = (
        per_key.filter(F.col("_ever") > 0)
        .groupBy(*group_by)
        .agg(
            F.count("_live").alias("count"),
            F.coalesce(F.sum("_live"), F.lit(0)).alias("sum"),
        )
    )
    return with_average(totals)


def with_average(totals: DataFrame) -> DataFrame:
    """Add ``average``: ``sum`` divided by ``count`` in 32-bit precision, or 0 for an empty group."""
    return totals.withColumn("average", safe_divide(F.col("sum"), F.col("count")))


def to_signed_changes(
    changelog: DataFrame, keys: Sequence[str], value: str, order: str = "seq"
) -> DataFrame:
    """Expand each record into a retraction of the old value (``weight`` -1) and an insert of the new one (1).

    Any count or sum over the live values can then be computed as a weighted sum.
    """

    def build_change(weight: int, column: str) -> Column:
        return F.struct(F.lit(weight).alias("weight"), F.col(column).alias(value))

    transitions = with_previous(
        changelog.select(order, *keys, value), keys, {"_before": value}, order
    )
    change_rows = F.inline(F.array(build_change(-1, "_before"), build_change(1, value)))
    changes = transitions.select(order, *keys, change_rows).filter(
        F.col(value).isNotNull()
    )
    return changes.select(order, "weight", *keys, value)


def live_value_count_history(
    changelog: DataFrame, keys: Sequence[str], value: str, order: str = "seq"
) -> DataFrame:
    """Return every intermediate ``count`` of :func:`count_live_values`, applying retractions first."""
    running_count = (F.sum, F.col("weight").cast("bigint"))
    with table_chain():
        changes = to_signed_changes(changelog, keys, value, order).select(
            order, "weight", value
        )
        return with_running_aggregates(
            changes, [value], {"count": running_count}, order=[order, "weight"]
        )


def compute_daily_changes(
    changelog: DataFrame, keys: Sequence[str], value: str, order: str = "seq"
) -> DataFrame:
    """Return each key's value ``before`` and ``after`` every ``day`` on which it has a record.

    The value after a day comes from the latest record dated on or before that day. Records are first
    deduplicated by key and day, so a window partition holds at most one row per day.
    """
    daily_records = get_latest_records(
        changelog.select(*keys, "day", order, value), [*keys, "day"], order
    )
    window = Window.partitionBy(*keys).orderBy("day")

    def get_latest_value(frame_end: int) -> Column:
        return F.max_by(value, order).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return daily_records.select(
        *keys,
        "day",
        get_latest_value(-1).alias("before"),
        get_latest_value(Window.currentRow).alias("after"),
    )
