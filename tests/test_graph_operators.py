"""Tests comparing set overlap, connected components and message passing with brute force on skewed graphs."""

import random
from collections import Counter, defaultdict
from math import sqrt

import pytest
from pyspark.sql import functions as F

from retally.operators import overlap
from retally.operators.communities import detect_communities
from retally.operators.components import connected_components
from retally.operators.graph import BipartiteGraph
from retally.operators.overlap import find_nearest_sets
from retally.operators.slicing import GROUP_ROWS_CONF_KEY
from retally.plans import network
from retally.scratch import materialize
from retally.session import default_settings
from tests.support import assert_same_rows, create_dataframe, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("small_groups")

EDGE_SCHEMA = "user_id string, book_id string"


def make_edges_with_high_degree_users(num_high_degree_users):
    rng = random.Random(num_high_degree_users)
    edges = {(f"u{rng.randrange(60)}", f"b{rng.randrange(50)}") for _ in range(300)}
    edges |= {(f"u{user}", "b0") for user in range(60)}
    edges |= {
        (f"avid{n}", f"b{book}")
        for n in range(num_high_degree_users)
        for book in rng.sample(range(150), 120)
    }
    return sorted(edges)


@pytest.mark.parametrize("avid, min_shared", [(0, 3), (1, 3), (5, 3), (2, 1), (13, 3)])
def test_nearest_sets_match_brute_force_under_varying_skew(spark, avid, min_shared):
    edges = make_edges_with_high_degree_users(avid)
    readers_by_book = defaultdict(set)
    for user, book in edges:
        readers_by_book[book].add(user)
    expected = []
    for book, readers in readers_by_book.items():
        neighbours = [
            (
                other_book,
                len(readers & other_readers),
                len(readers & other_readers) / sqrt(len(readers) * len(other_readers)),
            )
            for other_book, other_readers in readers_by_book.items()
            if other_book != book and len(readers & other_readers) >= min_shared
        ]
        neighbours.sort(key=lambda neighbour: (-round(neighbour[2], 9), neighbour[0]))
        expected += [
            (book, len(readers), *neighbour, rank)
            for rank, neighbour in enumerate(neighbours[:4], 1)
        ]
    result = find_nearest_sets(
        create_dataframe(spark, edges, EDGE_SCHEMA),
        "book_id",
        "user_id",
        4,
        min_shared,
        tile_size=8,
    )
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("users", [11, 50])
def test_skips_pair_generation_for_members_common_to_all_sets(spark, users):
    spark.conf.set(GROUP_ROWS_CONF_KEY, "10000")
    num_books = 100_000
    edges_df = spark.range(num_books * users).select(
        F.floor(F.col("id") / users).alias("book"), (F.col("id") % users).alias("user")
    )
    nearest_df = find_nearest_sets(edges_df, "book", "user", count=2, min_shared=3)
    assert collect_sorted_rows(nearest_df.groupBy("other").count()) == [
        (0, num_books - 1),
        (1, num_books - 1),
        (2, 2),
    ]


def test_pairs_that_cannot_reach_min_shared_are_not_materialized(spark, monkeypatch):
    rng = random.Random(0)
    edges = [
        (f"u{user}", f"b{book}")
        for user in range(100)
        for book in rng.sample(range(1000), 40)
    ]
    edges += [("avid", f"b{book}") for book in range(100)]
    materialized_row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        materialized_row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(overlap, "materialize", materialize_and_count)
    assert not find_nearest_sets(
        create_dataframe(spark, edges, EDGE_SCHEMA),
        "book_id",
        "user_id",
        4,
        3,
        tile_size=50,
    ).isEmpty()
    assert max(materialized_row_counts) <= len(edges)


@pytest.mark.parametrize("users, batch_rows", [(5, 2), (90, 10_000)])
def test_partial_counts_across_batches_or_tasks_sum_to_min_shared(
    spark, users, batch_rows
):
    edges = [(f"u{user}", f"b{book}") for user in range(users) for book in range(30)]
    edges += [(f"only{book}", f"b{book}") for book in range(30)]
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        nearest_df = find_nearest_sets(
            create_dataframe(spark, edges, EDGE_SCHEMA),
            "book_id",
            "user_id",
            29,
            min_shared=users,
        )
        assert collect_sorted_rows(nearest_df.groupBy("shared").count()) == [
            (users, 30 * 29)
        ]


def test_connected_components_handles_long_paths_and_disconnected_subgraphs(spark):
    path_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1100)]
    edges = [*path_edges, *star_edges, (2000, 2001), (2001, 2000), (3000, 3000)]
    nodes_by_component = defaultdict(set)
    node_labels = collect_sorted_rows(
        connected_components(create_dataframe(spark, edges, "a int, b int"))
    )
    for node, label in node_labels:
        nodes_by_component[label].add(node)
    expected = [set(range(301)), set(range(1000, 1100)), {2000, 2001}, {3000}]
    assert sorted(nodes_by_component.values(), key=min) == expected
    assert len(node_labels) == sum(map(len, expected))


def test_book_shared_by_all_users_does_not_merge_communities(spark):
    rng = random.Random(0)
    edges = [
        (f"u{user}", f"b{user % 12}-{book}")
        for user in range(240)
        for book in rng.sample(range(6), 4)
    ]
    edges += [(f"u{user}", "bestseller") for user in range(240)]
    assignments = collect_sorted_rows(
        detect_communities(
            create_dataframe(spark, edges, EDGE_SCHEMA), "user_id", "book_id"
        ),
        "user_id",
        "community",
    )
    assert len(assignments) == 240
    assert (
        len({(int(user[1:]) % 12, label) for user, label in assignments})
        == len({label for _, label in assignments})
        == 12
    )


def test_high_degree_node_sends_one_message_per_neighbour(spark):
    edges = make_edges_with_high_degree_users(2)
    book_degrees = Counter(book for _, book in edges)
    expected = defaultdict(int)
    for user, book in edges:
        expected[user] += book_degrees[book]
    with BipartiteGraph(
        create_dataframe(spark, edges, EDGE_SCHEMA), "user_id", "book_id"
    ) as graph:
        user_totals_df = graph.send(
            graph.nodes("book_id"), "book_id", F.col("degree"), F.sum("message")
        )
        assert dict(collect_sorted_rows(user_totals_df, "user_id", "value")) == expected


def test_pagerank_after_odd_number_of_iterations(spark):
    edges = make_edges_with_high_degree_users(1)
    adjacency = defaultdict(list)
    for user, book in edges:
        adjacency[user].append(book)
        adjacency[book].append(user)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(3):
        contributions = {
            node: score / len(adjacency[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(contributions[neighbour] for neighbour in neighbours)
            for node, neighbours in adjacency.items()
        }
    expected = [
        (book, len(adjacency[book]), scores[book])
        for book in {book for _, book in edges}
    ]
    result = network.compute_book_pagerank(
        create_dataframe(spark, edges, EDGE_SCHEMA), iterations=3
    )
    assert_same_rows(collect_sorted_rows(result), expected)
