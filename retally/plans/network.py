"""Graph analytics on the bipartite user-book graph, with one edge per live rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retally.operators.components import connected_components
from retally.operators.graph import BipartiteGraph
from retally.operators.lookup import salted_join
from retally.operators.overlap import find_nearest_sets
from retally.plans.ratings import USER_BOOK_KEY
from retally.scratch import materialize


def find_similar_books(
    ratings_df: DataFrame, size: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each book's nearest neighbors by exact cosine similarity of their reader sets."""
    neighbors_df = find_nearest_sets(ratings_df, "book_id", "user_id", size, min_shared)
    return neighbors_df.withColumnsRenamed(
        {"size": "readers", "other": "other_book_id"}
    )


def find_connected_components(ratings_df: DataFrame) -> DataFrame:
    """Return each user's and book's connected component, identified by its smallest book id, and its size."""
    edges_df = ratings_df.select(
        F.concat(F.lit("user:"), "user_id").alias("a"),
        F.concat(F.lit("book:"), "book_id").alias("b"),
    )
    node_type = F.substring_index("node", ":", 1)
    node_id = F.substr("node", F.instr("node", ":") + 1)
    labelled_df = connected_components(edges_df)
    nodes_df = materialize(
        labelled_df.select(node_type.alias("kind"), node_id.alias("id"), "label")
    )
    is_book = F.col("kind") == "book"
    components_df = nodes_df.groupBy("label").agg(
        F.min(F.when(is_book, F.col("id"))).alias("component"),
        F.count_if(~is_book).alias("users"),
        F.count_if(is_book).alias("books"),
    )
    components_df = materialize(components_df)
    component_sizes_df = components_df.select("label", F.col("users") + F.col("books"))
    return salted_join(
        nodes_df, components_df, "label", counts=component_sizes_df
    ).drop("label")


def compute_book_pagerank(
    ratings_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each book's PageRank ``score`` over a fixed number of iterations from uniform initial scores.

    Book scores depend only on the previous iteration's user scores, and vice versa, so each
    iteration computes only the side of the graph that the final book scores depend on.
    """
    with BipartiteGraph(ratings_df.select(USER_BOOK_KEY), *USER_BOOK_KEY) as graph:
        uniform_score = 1 / max(graph.node_count, 1)
        score = (1 - damping) * uniform_score + damping * F.sum("message")
        source_sides = [
            "user_id" if remaining % 2 else "book_id"
            for remaining in range(iterations, -1, -1)
        ]
        nodes_df = graph.nodes(source_sides[0]).withColumn(
            "value", F.lit(uniform_score)
        )
        for side in source_sides[:-1]:
            nodes_df = graph.send(
                nodes_df, side, F.col("value") / F.col("degree"), score
            )
        return materialize(nodes_df.toDF("book_id", "readers", "score"))
