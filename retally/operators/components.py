"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.operators.lookup import salted_join
from retally.scratch import materialize

# Under a fixed node ordering, a hub merges into its top-ranked neighbor and then absorbs the others.
# Reordering every few passes prevents a long chain from contracting only at its ends.
_PASSES_PER_ORDERING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign every ``node`` in columns ``a`` and ``b`` a ``label``: a representative node of its component.

    Each pass merges every node into the node with the lowest hash among itself and its neighbors,
    until no edges remain. A pass removes a constant fraction of the nodes, so even long chains take
    a logarithmic number of passes, each on a smaller graph.
    """
    edges = materialize(edges.select("a", "b"))
    merge_maps: list[DataFrame] = []
    while not merge_maps or not edges.isEmpty():
        merge_maps.append(
            materialize(
                _choose_merge_targets(
                    edges, salt=len(merge_maps) // _PASSES_PER_ORDERING
                )
            )
        )
        edges = materialize(_contract_edges(edges, merge_maps[-1]))

    labels = merge_maps.pop().select("node", F.col("target").alias("label"))
    for merge_map in reversed(merge_maps):
        degrees = merge_map.select("node", "degree")
        joined = salted_join(
            merge_map, labels.toDF("target", "label"), "target", "left", counts=degrees
        )
        labels = joined.select("node", F.coalesce("label", "target").alias("label"))
    return labels


def _choose_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(salt), node)

    min_endpoint = (
        F.when(hash_node("a") < hash_node("b"), F.col("a"))
        .otherwise(F.col("b"))
        .alias("target")
    )
    candidates = edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
    target = F.min_by("target", hash_node("target")).alias("target")
    return candidates.groupBy("node").agg(target, F.count("*").alias("degree"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    targets = merge_map.select("node", "target")
    degrees = merge_map.select("node", "degree")
    remapped = edges
    for endpoint in ("a", "b"):
        remapped = salted_join(
            remapped,
            targets.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            counts=degrees,
        )
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return (
        remapped.filter(F.col("new_a") != F.col("new_b")).select(*endpoints).distinct()
    )
