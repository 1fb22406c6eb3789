"""Approximate distinct counts and quantiles from mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retally.functions.clock import to_utc_date
from retally.sources.tables import KeyedTable

# A theta sketch keeps the 2^14 smallest hashes: it is exact up to that many values, has a standard
# error of 0.8% beyond that, and is unaffected by input order or duplicates.
_THETA_LG_NOM_ENTRIES = 14

# A KLL sketch of this size has a rank error below 0.05% and stores 64-bit values exactly.
_KLL_K = 8000


def estimate_distinct_readers(valid_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct users with any action on each book."""
    return valid_df.groupBy("book_id").agg(
        F.theta_sketch_estimate(_user_sketch_agg()).alias("readers")
    )


def daily_users_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of active-user sketches, one per UTC day and at most 128 kB each."""
    return KeyedTable(spark, path, "day date, users binary", ["day"])


def merge_daily_users(
    table: KeyedTable, valid_df: DataFrame, increment_name: str
) -> None:
    """Merge actions into a :func:`daily_users_table`. Increments may overlap or arrive late."""
    incoming_df = valid_df.groupBy(to_utc_date(F.col("ts")).alias("day")).agg(
        _user_sketch_agg().alias("arrived")
    )
    merged_sketch = F.theta_union("arrived", "users", _THETA_LG_NOM_ENTRIES)
    joined_df = incoming_df.join(table.read(), "day", "left")
    table.upsert(
        joined_df.select("day", F.coalesce(merged_sketch, "arrived").alias("users")),
        increment_name,
    )


def estimate_rolling_active_users(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative active users from the daily sketches."""
    day_window = Window.orderBy(F.unix_date("day"))

    def estimate_users_since(start_offset_days: int) -> Column:
        merged_sketch = F.theta_union_agg("users", _THETA_LG_NOM_ENTRIES)
        return F.theta_sketch_estimate(
            merged_sketch.over(day_window.rangeBetween(start_offset_days, 0))
        )

    return daily_sketches_df.select(
        "day",
        F.theta_sketch_estimate("users").alias("day_users"),
        estimate_users_since(-6).alias("week_users"),
        estimate_users_since(Window.unboundedPreceding).alias("total_users"),
    )


def estimate_daily_amount_quantiles(
    valid_df: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate amount percentiles per UTC day. Each estimate is an amount observed on that day."""
    daily_sketches_df = valid_df.groupBy(to_utc_date(F.col("ts")).alias("day")).agg(
        F.kll_sketch_agg_bigint("amount", _KLL_K).alias("amounts"),
        F.count("*").alias("transactions"),
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    amounts = F.kll_sketch_get_quantile_bigint("amounts", ranks).alias("amount")
    quantiles = F.arrays_zip(F.lit(list(percentiles)).alias("percent"), amounts)
    return daily_sketches_df.select("day", F.inline(quantiles), "transactions")


def _user_sketch_agg() -> Column:
    # Hash the ID first, because the sketch ignores empty strings.
    return F.theta_sketch_agg(F.xxhash64("user_id"), _THETA_LG_NOM_ENTRIES)
