"""Skew-tolerant many-to-one joins against a lookup table with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retally.operators.slicing import get_group_row_limit
from retally.scratch import materialize
from retally.session import get_shuffle_partitions

_SHARDS_PER_TASK = 8
_MAX_HOT_KEYS = 10_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    counts: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Perform ``df.join(lookup_df, key, how)`` as an inner or left join, salting the hot keys.

    A hot key's rows are spread across several shards, and its ``lookup_df`` row is replicated to
    each. Only the list of the 10,000 hottest keys is broadcast; any other key has under 0.01% of the
    rows. ``counts`` has two columns, the key and its approximate row count; pass it if already
    materialized to avoid an extra scan of ``df``. ``strategy`` is a join hint for ``lookup_df``.
    """
    spark = df.sparkSession
    shard_count = F.least(
        F.ceil(F.col("count") / get_group_row_limit(spark)),
        F.lit(_SHARDS_PER_TASK * get_shuffle_partitions(spark)),
    )
    if counts is None:
        counts = materialize(df.groupBy(key).count().filter(shard_count > 1))
    hot_key_counts = (
        counts.toDF(key, "count").filter(shard_count > 1).orderBy(F.desc("count"))
    )

    def apply_hint(side: DataFrame) -> DataFrame:
        return side.hint(strategy) if strategy else side

    if hot_key_counts.first() is None:
        return df.join(apply_hint(lookup_df), key, how)

    hot_keys = F.broadcast(
        materialize(
            hot_key_counts.limit(_MAX_HOT_KEYS).select(
                key, shard_count.alias("_shards")
            )
        )
    )
    key_shard_count = F.coalesce("_shards", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*df.columns), key_shard_count).alias("_shard")
    all_salts = F.explode(F.sequence(F.lit(0), key_shard_count - 1)).alias("_shard")
    salted_df = df.join(hot_keys, key, "left").select(*df.columns, row_salt)
    replicated_df = lookup_df.join(hot_keys, key, "left").select(
        *lookup_df.columns, all_salts
    )
    return salted_df.join(apply_hint(replicated_df), [key, "_shard"], how).drop(
        "_shard"
    )
