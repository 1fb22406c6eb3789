"""Iterative message passing between the two sides of a bipartite graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.operators.slicing import get_group_row_limit
from retally.scratch import materialize
from retally.session import get_shuffle_partitions

# Keep this even, so the query plan between materializations is always the same and reuses its generated code.
_SENDS_PER_MATERIALIZATION = 4


class BipartiteGraph:
    """A bipartite graph over two node ID columns, partitioned for iterative message passing.

    Edges are partitioned and sorted once per side, so each pass shuffles only node values and
    partial aggregates. A hub's edges are salted across several shards, and its value is replicated
    to each. Use the graph as a context manager, and materialize results before exiting it.
    """

    def __init__(self, edges: DataFrame, left: str, right: str):
        spark = edges.sparkSession
        self.edges = materialize(edges)
        self._opposite = {left: right, right: left}
        self._layouts: dict[str, DataFrame] = {}
        self._sends = 0

        endpoints = [
            F.struct(F.lit(side).alias("side"), F.col(side).alias("id"))
            for side in (left, right)
        ]
        nodes = self.edges.select(F.inline(F.array(*endpoints))).groupBy("side", "id")
        self._nodes = materialize(nodes.agg(F.count("*").alias("degree")))
        aggregates = (
            F.count("*").alias("nodes"),
            F.sum("degree").alias("edges"),
            F.max("degree").alias("hub"),
        )
        side_stats = self._nodes.groupBy("side").agg(*aggregates).collect()
        self.node_count = sum(stats.nodes for stats in side_stats)

        edge_count = side_stats[0].edges if side_stats else 0
        self._shard_edges = get_group_row_limit(spark, edge_count)
        target_partitions = max(
            spark.sparkContext.defaultParallelism, edge_count // self._shard_edges
        )
        self._partitions = min(get_shuffle_partitions(spark), target_partitions)
        # Sharding adds a shuffle per pass, so it only pays off when a node exceeds one task's share of edges.
        skew_threshold = max(self._shard_edges, edge_count // self._partitions)
        self._sharded = {
            stats.side for stats in side_stats if stats.hub > skew_threshold
        }

    def __enter__(self) -> BipartiteGraph:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for cached_edges in self._layouts.values():
            cached_edges.unpersist()

    def nodes(self, side: str) -> DataFrame:
        """Return the nodes of one side with their ``degree``."""
        return self._nodes.filter(F.col("side") == side).select(
            F.col("id").alias(side), "degree"
        )

    def send(
        self, nodes: DataFrame, side: str, message: Column, agg_expr: Column
    ) -> DataFrame:
        """Send ``message`` from each of the ``nodes`` of ``side`` along all its edges.

        Returns the opposite side's nodes with their ``degree`` and a ``value`` computed by
        ``agg_expr``, which may reference the ``message`` column and any edge column.
        """
        message_columns = [F.col(side), message.alias("message")]
        if side in self._sharded:
            message_columns.append(
                F.explode(F.sequence(F.lit(0), self._shards() - 1)).alias("_shard")
            )
        messages = nodes.select(message_columns)
        if self._partitions < get_shuffle_partitions(nodes.sparkSession):
            # Otherwise Spark would reshuffle the edges to match the messages' partition count.
            messages = messages.repartition(self._partitions, *self._keys(side))
        joined = self._layout(side).join(messages.hint("merge"), self._keys(side))
        aggregated = joined.groupBy(self._opposite[side]).agg(
            F.count("*").alias("degree"), agg_expr.alias("value")
        )
        self._sends += 1
        return (
            aggregated
            if self._sends % _SENDS_PER_MATERIALIZATION
            else materialize(aggregated)
        )

    def _shards(self) -> Column:
        return F.coalesce(F.ceil(F.col("degree") / self._shard_edges), F.lit(1))

    def _keys(self, side: str) -> list[str]:
        return [side, "_shard"] if side in self._sharded else [side]

    def _layout(self, side: str) -> DataFrame:
        if side not in self._layouts:
            edges, keys = self.edges, self._keys(side)
            if side in self._sharded:
                hubs = F.broadcast(
                    self.nodes(side).filter(F.col("degree") > self._shard_edges)
                )
                shard = F.pmod(F.xxhash64(self._opposite[side]), self._shards())
                edges = edges.join(hubs, side, "left").select(
                    *edges.columns, shard.alias("_shard")
                )
            self._layouts[side] = edges.repartition(
                self._partitions, *keys
            ).sortWithinPartitions(*keys)
            # The optimizer only uses a cached DataFrame's partitioning once the cache is populated.
            self._layouts[side].persist().count()
        return self._layouts[side]
