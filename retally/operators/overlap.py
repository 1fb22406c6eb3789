"""Exact top-k set similarity self-join that scales even when many members appear in every set.

A member of n sets generates n * n set pairs, far too many to enumerate for a frequent member.
However, most sets look identical when restricted to frequent members. Members are therefore bucketed
into *tiers* by frequency, and at each tier the sets with the same members in that tier and above form
a *group*. A member only generates pairs of groups in its own tier, and the overlap of two sets is the
sum of their groups' overlaps across tiers. Only a group's smallest sets can be nearest neighbors.

The cost per member is thus quadratic in its number of groups rather than sets, and the work is split
into tiles of bounded size. Groups are identified by 128-bit hashes of their members.

Most pairs co-occur too rarely to qualify. Partners are therefore shuffled as arrays to the smaller
group of each pair and counted there, and pairs that cannot reach the minimum overlap even with the
higher tiers are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.operators.lookup import salted_join
from retally.operators.ranking import with_global_position, top_n_per_group
from retally.operators.slicing import get_group_row_limit
from retally.scratch import materialize, table_chain
from retally.session import get_shuffle_partitions

_TIER_RATIO = 4.0
_OVERLAP_COLUMNS = ["a", "b", "needed", "met"]


class _Tier(NamedTuple):
    """A tier and its ``overlaps``, where ``met`` counts the tier's members shared by groups ``a <= b``."""

    number: int
    overlaps: DataFrame


def find_nearest_sets(
    memberships: DataFrame,
    set_id: str,
    member: str,
    count: int,
    min_shared: int,
    tile_size: int = 500,
) -> DataFrame:
    """Return each set's top ``count`` neighbors by cosine similarity that share at least ``min_shared`` members.

    ``memberships`` has one row per set and member. The result has ``set_id``, its ``size``, and each
    neighbor's ID as ``other``, with ``shared``, ``similarity`` and ``position``. Similarities equal
    to nine decimal places are ordered by ID. ``tile_size`` only affects how the work is partitioned.
    """
    memberships = materialize(
        memberships.select(
            F.col(set_id).alias("set"), F.col(member).alias("member")
        ).dropna(subset="member")
    )
    frequent = _find_frequent_members(memberships, tile_size)
    tier = F.ceil(F.log(_TIER_RATIO, F.col("count") / tile_size)).alias("tier")
    tier_ids = [*sorted(frequent.agg(F.collect_set(tier)).first()[0], reverse=True), 0]
    memberships = materialize(
        salted_join(
            memberships, frequent.select("member", tier), "member", "left", frequent
        ).fillna(0, "tier")
    )
    sets = _group_sets(memberships, tier_ids, min_shared)

    higher_tiers: list[_Tier] = []
    tier_neighbors = []
    for tier_id in tier_ids:
        representatives = sets.filter(F.col("number") == _group_column(tier_id))
        tier_memberships = memberships.filter(F.col("tier") == tier_id).select(
            "set", "member"
        )
        # Lower tiers build on the overlaps of higher tiers, so only the lowest tier can prune pairs.
        min_overlap = (
            (F.lit(1) if tier_id else min_shared - F.col("common_members"))
            .cast("bigint")
            .alias("needed")
        )
        shard_count = F.ceil(
            F.col(f"members_{tier_id}") / get_group_row_limit(memberships.sparkSession)
        ).alias("shards")
        groups = representatives.select(
            "set",
            F.struct(F.col("number").alias("a"), min_overlap, shard_count).alias(
                "group"
            ),
        )
        with table_chain():
            group_members = salted_join(
                tier_memberships,
                groups,
                "set",
                counts=sets.select("set", f"members_{tier_id}"),
            ).drop("set")
            tiles = (
                _build_tiles(group_members, tile_size)
                if tier_id
                else _build_chunks(group_members, "member").withColumn(
                    "others", F.lit(None)
                )
            )
            overlaps = materialize(_count_overlaps(tiles))
        pairs = _add_higher_tier_overlaps(
            overlaps, representatives, higher_tiers
        ).filter(F.col("shared") >= min_shared)
        tier_neighbors.append(
            _select_top_neighbors(
                pairs,
                sets.select("set", "size", _group_column(tier_id).alias("a")),
                count,
            )
        )
        higher_tiers.append(_Tier(tier_id, overlaps))

    # A pair's count is complete at the lowest tier where it co-occurs, and can only be lower at other tiers.
    grouped_pairs = reduce(DataFrame.union, tier_neighbors).groupBy(
        "set", "size", "other", "other_size"
    )
    similarity = F.max("shared") / F.sqrt(
        F.col("size").cast("double") * F.col("other_size")
    )
    scored = grouped_pairs.agg(
        F.max("shared").alias("shared"), similarity.alias("similarity")
    ).drop("other_size")
    order = [F.round("similarity", 9).desc(), F.asc("other")]
    return top_n_per_group(scored, ["set"], order, count).withColumnRenamed(
        "set", set_id
    )


def _find_frequent_members(memberships: DataFrame, tile_size: int) -> DataFrame:
    return materialize(
        memberships.groupBy("member").count().filter(F.col("count") > tile_size)
    )


def _group_column(tier: int) -> Column:
    return F.col(f"group_{tier}")


def _group_sets(memberships: DataFrame, tiers: list[int], min_shared: int) -> DataFrame:
    """Return each set's ``size``, its rank by size as ``number``, and its group ID per tier, if any.

    A group's ID is the lowest ``number`` in it. Members are also counted per tier, and
    ``common_members`` totals those above the lowest tier.
    """

    def build_signature(tier: int) -> Column:
        is_included = F.col("tier") >= tier
        hashes = [
            F.bit_xor(F.when(is_included, F.xxhash64(F.lit(seed), "member")))
            for seed in (0, 1)
        ]
        return F.when(F.bool_or(is_included), F.array(*hashes)).alias(
            f"signature_{tier}"
        )

    member_counts = [
        F.count_if(F.col("tier") == tier).alias(f"members_{tier}") for tier in tiers
    ]
    frequent_count = F.count_if(F.col("tier") > 0).alias("common_members")
    sets = memberships.groupBy("set").agg(
        F.count("*").alias("size"),
        frequent_count,
        *member_counts,
        *map(build_signature, tiers),
    )
    sets = with_global_position(
        sets.filter(F.col("size") >= min_shared), [F.col("size"), F.col("set")]
    )
    sets = materialize(sets.withColumnRenamed("position", "number"))
    for tier in tiers:
        key = f"signature_{tier}"
        sets_with_signature = sets.filter(F.isnotnull(key))
        groups = sets_with_signature.groupBy(key).agg(
            F.min("number").alias(f"group_{tier}")
        )
        grouped = salted_join(sets_with_signature, groups, key).unionByName(
            sets.filter(F.isnull(key)), allowMissingColumns=True
        )
        sets = materialize(grouped.drop(key))
    return sets


def _build_chunks(memberships: DataFrame, *keys: Column | str) -> DataFrame:
    return materialize(
        memberships.groupBy(*keys).agg(
            F.sort_array(F.collect_list("group")).alias("held")
        )
    )


def _build_tiles(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Split each member's groups into chunks (``held``), emitted once alone and once per other chunk (``others``)."""
    memberships = materialize(memberships)
    frequent = _find_frequent_members(memberships, tile_size)
    chunk_count = F.coalesce(F.ceil(F.col("count") / tile_size), F.lit(1))
    chunk_id = F.pmod(F.xxhash64("group.a"), chunk_count).alias("chunk")
    chunks = _build_chunks(
        salted_join(memberships, frequent, "member", "left", frequent),
        "member",
        chunk_count.alias("parts"),
        chunk_id,
    )

    partner_id = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("chunk"))
    )
    partner_chunks = chunks.select("member", "chunk", "held.a").toDF(
        "member", "partner", "others"
    )
    chunk_pairs = chunks.withColumn("partner", partner_id).join(
        partner_chunks, ["member", "partner"]
    )
    tiles = chunk_pairs.unionByName(chunks, allowMissingColumns=True)
    return tiles.repartition(
        get_shuffle_partitions(memberships.sparkSession), "member", "chunk", "partner"
    )


def _count_overlaps(tiles: DataFrame) -> DataFrame:
    """Return group pairs ``a <= b`` whose shared member count, ``met``, reaches the threshold for ``a``.

    The partner lists of a group with many members are salted across its ``shards``, and the partial
    counts are summed.
    """
    tiles = tiles.select(
        "member",
        "held",
        F.col("held.a").alias("own"),
        F.col("others").cast("array<bigint>"),
    )
    exploded = tiles.select("member", "own", "others", F.posexplode("held")).select(
        "*", "col.*"
    )
    following_groups = F.slice("own", F.col("pos") + 2, F.size("own"))
    partners = F.coalesce(
        F.filter("others", lambda other: other > F.col("a")), following_groups
    ).alias("partners")
    shard = F.pmod(F.xxhash64("member"), F.col("shards")).alias("shard")
    partner_lists = exploded.filter(
        F.isnotnull("others") | (F.col("pos") + 1 < F.size("own"))
    )
    partner_lists = (
        partner_lists.select("a", "needed", "shards", shard, partners)
        .repartition("a", "shard")
        .sortWithinPartitions("a")
    )
    partial_counts = partner_lists.mapInArrow(
        _count_partners, ", ".join(f"{name} bigint" for name in _OVERLAP_COLUMNS)
    )
    self_pairs = exploded.filter(F.isnull("others")).select(
        "a", F.col("a").alias("b"), "needed", F.lit(1)
    )
    totals = (
        partial_counts.union(self_pairs)
        .groupBy("a", "b", "needed")
        .agg(F.sum("met").alias("met"))
    )
    return totals.filter(F.col("met") >= F.col("needed")).drop("needed")


def _count_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the ``partners`` in batches sorted by ``a``, pruning counts that are final and below the threshold."""
    for batch in batches:
        groups, first_rows, group_indices = np.unique(
            batch["a"].to_numpy(), return_index=True, return_inverse=True
        )
        min_overlap = batch["needed"].to_numpy()[first_rows]
        is_partial = batch["shards"].to_numpy()[first_rows] > 1
        # The first and last groups may continue in an adjacent batch.
        is_partial[:1] = is_partial[-1:] = True
        partners = batch["partners"].flatten().to_numpy()
        stride = partners.max(initial=0) + 1
        encoded_pairs = (
            np.repeat(
                group_indices * stride, batch["partners"].value_lengths().to_numpy()
            )
            + partners
        )
        pairs, pair_counts = np.unique(encoded_pairs, return_counts=True)
        keep_mask = pair_counts >= np.where(is_partial, 1, min_overlap)[pairs // stride]
        pair_groups, partner_ids = np.divmod(pairs[keep_mask], stride)
        yield pa.record_batch(
            [
                groups[pair_groups],
                partner_ids,
                min_overlap[pair_groups],
                pair_counts[keep_mask],
            ],
            _OVERLAP_COLUMNS,
        )


def _ordered_pair(one: str, other: str) -> tuple[Column, Column]:
    return F.least(one, other).alias("a"), F.greatest(one, other).alias("b")


def _add_higher_tier_overlaps(
    overlaps: DataFrame, representatives: DataFrame, higher_tiers: list[_Tier]
) -> DataFrame:
    """Return group pairs with their ``shared`` member count summed over their own tier and ``higher_tiers``."""
    pairs = overlaps.withColumnRenamed("met", "shared")
    for tier in higher_tiers:
        parent_groups = representatives.select(
            "number", _group_column(tier.number)
        ).dropna()
        for side in ("a", "b"):
            pairs = materialize(
                salted_join(
                    pairs, parent_groups.toDF(side, f"above_{side}"), side, "left"
                )
            )
        has_both_parents = F.isnotnull("above_a") & F.isnotnull("above_b")
        keyed_pairs = pairs.filter(has_both_parents).withColumn(
            "pair", F.struct(*_ordered_pair("above_a", "above_b"))
        )
        joined = salted_join(
            keyed_pairs,
            tier.overlaps.select(F.struct("a", "b").alias("pair"), "met"),
            "pair",
            "left",
        )
        updated = joined.select(
            "a", "b", (F.col("shared") + F.zeroifnull("met")).alias("shared")
        )
        pairs = updated.union(pairs.filter(~has_both_parents).select(updated.columns))
    return pairs


def _select_top_neighbors(pairs: DataFrame, sets: DataFrame, count: int) -> DataFrame:
    """Return each set's nearest neighbors from the groups paired with its own group, ``a``.

    Each step keeps ``count + 1`` candidates, because one of them may be the set itself.
    """

    def collect_top_n(df: DataFrame, order: list[Column], *fields: str) -> DataFrame:
        top_rows = top_n_per_group(df, ["a"], order, count + 1)
        return top_rows.groupBy("a").agg(
            F.collect_list(F.struct(*fields)).alias("best")
        )

    sets = sets.filter(F.isnotnull("a"))
    neighbor_columns = "other", "other_size"
    smallest_sets = collect_top_n(
        sets.toDF(*neighbor_columns, "a"),
        [F.asc("other_size"), F.asc("other")],
        *neighbor_columns,
    )
    directions = F.array_distinct(F.array(F.array("a", "b"), F.array("b", "a")))
    symmetric_pairs = pairs.select(F.explode(directions).alias("ends"), "shared")
    symmetric_pairs = materialize(
        symmetric_pairs.select(
            F.col("ends")[0].alias("a"), F.col("ends")[1].alias("b"), "shared"
        )
    )
    candidates = salted_join(
        symmetric_pairs, smallest_sets.toDF("b", "best"), "b"
    ).select("a", "shared", F.inline("best"))

    score = F.col("shared").cast("double") * F.col("shared") / F.col("other_size")
    nearest = collect_top_n(
        candidates, [score.desc(), F.asc("other")], *neighbor_columns, "shared"
    )
    neighbors = salted_join(sets, nearest, "a").select("set", "size", F.inline("best"))
    return neighbors.filter(F.col("set") != F.col("other"))
