"""Bipartite community detection by label propagation, linear in the number of edges.

See Barber and Clark, "Detecting network communities by propagating labels under constraints" (2009).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retally.operators.lookup import salted_join
from retally.scratch import materialize

# A node linked to more than this fraction of the other side is a weak signal of its neighbors' communities.
_HUB_FRACTION = 0.1


def detect_communities(
    edges: DataFrame, side: str, opposite: str, iterations: int = 2
) -> DataFrame:
    """Return each node of ``side`` with its ``degree`` and ``community``. ``edges`` should be materialized.

    Each node is initialized to the community of its highest-degree non-hub neighbor. The two sides
    then alternate, with each node joining the community whose neighbor count most exceeds the count
    expected by chance.
    """
    node_count = edges.select(side).distinct().count()
    degrees = materialize(edges.groupBy(opposite).count())
    non_hub_degree = F.when(
        F.col("count") <= _HUB_FRACTION * node_count, F.col("count")
    )
    initial_community = F.xxhash64(
        F.max(F.struct(non_hub_degree, opposite))[opposite]
    ).alias("community")
    neighbors = salted_join(edges, degrees, opposite, counts=degrees)
    nodes = materialize(
        neighbors.groupBy(side).agg(F.count("*").alias("degree"), initial_community)
    )
    edge_count = edges.count()
    for sender, receiver in [(side, opposite), (opposite, side)] * iterations:
        nodes = _propagate_labels(edges, edge_count, nodes, sender, receiver)
    return nodes


def _propagate_labels(
    edges: DataFrame, edge_count: int, nodes: DataFrame, sender: str, receiver: str
) -> DataFrame:
    community_sizes = materialize(
        nodes.groupBy("community").agg(F.sum("degree").alias("edges"))
    )
    senders = salted_join(
        nodes.drop("degree"), community_sizes, "community", counts=community_sizes
    )
    messages = salted_join(
        edges, senders, sender, counts=nodes.select(sender, "degree")
    )
    votes = materialize(messages.groupBy(receiver, "community", "edges").count())
    degrees = materialize(votes.groupBy(receiver).agg(F.sum("count").alias("degree")))
    modularity_gain = F.col("count") - F.col("degree") * (F.col("edges") / edge_count)
    best_community = F.max(F.struct(modularity_gain, "community"))["community"].alias(
        "community"
    )
    return materialize(
        salted_join(votes, degrees, receiver, counts=degrees)
        .groupBy(receiver, "degree")
        .agg(best_community)
    )
