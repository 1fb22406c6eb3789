"""Tests for SimHash against a reference implementation, and the trie join against all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from retally.llm import hamming_join, queries
from retally.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from retally.llm.trie import cluster_keys
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import create_dataframe, in_order, collect_sorted_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    while (
        labels
        != (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = min_labels
    return labels


def brute_force_groups(keys, max_distance):
    keys = np.array(keys, np.uint64)
    return label_connected_components(
        np.bitwise_count(keys[:, None] ^ keys) <= max_distance
    )


def generate_clustered_keys(seed, count, centres=5):
    rng = random.Random(seed)
    keys = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(centres))]
    while len(set(keys)) < count:
        keys.append(
            rng.choice(keys)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.array(sorted(set(keys)), np.uint64)


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.integers(8, 300), st.integers(0, 7))
def test_trie_clustering_matches_brute_force(seed, count, max_distance):
    first_keys = generate_clustered_keys(seed, count)
    second_keys = generate_clustered_keys(seed, count + 20)
    labels = cluster_keys(
        np.concatenate([first_keys, second_keys]), np.array([0, count]), max_distance
    )
    expected = [
        *brute_force_groups(first_keys, max_distance),
        *(brute_force_groups(second_keys, max_distance) + count),
    ]
    assert list(labels) == expected


def test_dense_cluster_avoids_pairwise_comparison():
    assert not cluster_keys(np.arange(1 << 17, dtype=np.uint64), np.array([0]), 4).any()


@pytest.mark.usefixtures("small_groups")
@pytest.mark.parametrize(
    "max_distance, leading_blocks, node_rows",
    [(4, 2, 9999), (4, 3, 9999), (4, 1, 25), (0, 1, 1)],
)
def test_hamming_join_is_exact_with_bounded_task_size(
    spark, monkeypatch, max_distance, leading_blocks, node_rows
):
    original_walk = hamming_join._walk

    def walk_with_size_check(leaves, distance):
        sizes = leaves.groupBy("trie", "depth", "home", "part").count()
        assert sizes.groupBy().max("count").first()[0] <= 3 * node_rows
        return original_walk(leaves, distance)

    monkeypatch.setattr(hamming_join, "_walk", walk_with_size_check)
    keys = generate_clustered_keys(7, 1200, centres=1)
    signed_keys = keys.view(np.int64).tolist()
    fingerprints = create_dataframe(
        spark, [(key,) for key in signed_keys], "fingerprint bigint"
    )
    adjacency = np.eye(len(keys), dtype=bool)
    for a, b in hamming_join.find_spanning_edges(
        fingerprints, max_distance, leading_blocks, node_rows
    ).collect():
        adjacency[signed_keys.index(a), signed_keys.index(b)] = True
    assert list(label_connected_components(adjacency | adjacency.T)) == list(
        brute_force_groups(keys, max_distance)
    )


def test_leading_block_count_grows_with_corpus_size():
    assert [
        hamming_join.choose_leading_block_count(count, 4)
        for count in (0, 10**9, 10**11, 10**13)
    ] == [2, 2, 3, 4]


@pytest.mark.usefixtures("small_groups")
def test_handles_exact_duplicates_near_duplicates_and_edge_case_rows(spark):
    long_text = generate_prose(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO ",
        "É",
        "é",
        long_text,
        f"{long_text} more",
        *[generate_prose(2)] * 90,
        generate_prose(3),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    expected = list(
        zip(range(len(texts)), fingerprints, brute_force_groups(fingerprints, 4))
    )
    docs = with_conflicting_columns(
        create_dataframe(
            spark, [*enumerate(texts), (8, texts[8]), (None, "x")], DOCS_SCHEMA
        ),
        "fingerprint",
        "node",
    )

    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in collect_sorted_rows(
            find_near_duplicate_groups(docs)
        )
    ]
    assert actual == in_order([*expected, expected[8], (None, *expected[3][1:])])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        0,
        3,
        4,
        5,
        6,
        7,
        9,
        10,
        11,
        13,
        103,
    ]


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, medium_data):
    docs = table(medium_data, "documents").sort_values("doc_id")
    fingerprints = [reference_simhash(text) for text in docs.text]
    groups = docs.doc_id.to_numpy()[brute_force_groups(fingerprints, 4)]
    expected = list(
        zip(
            docs.doc_id, (f"{fingerprint:016x}" for fingerprint in fingerprints), groups
        )
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, medium_data)) == expected
