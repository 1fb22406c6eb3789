"""Per-task step of a Hamming distance self-join: pairwise traversal of binary trie nodes in NumPy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_PAIRS_PER_BATCH = 1 << 16


class _TrieNodes(NamedTuple):
    """Path-compressed tries over sorted keys.

    A node covers the keys from ``first`` to ``last``, which agree on all bits outside the mask
    ``free``. Unless the mask is 0, the node's children are ``child`` and ``child + 1``.
    """

    first: np.ndarray
    last: np.ndarray
    free: np.ndarray
    child: np.ndarray


def cluster_keys(keys: np.ndarray, starts: np.ndarray, max_distance: int) -> np.ndarray:
    """Label each key with the lowest index in its connected component of nearby keys, per trie.

    ``keys`` are unsigned and sorted within each trie; ``starts`` holds each trie's start offset.
    A node pair is expanded only while the bits fixed in both nodes differ in at most
    ``max_distance`` positions. Pairs already known to be connected are pruned too, which avoids
    quadratic work on dense clusters. Depth-first traversal bounds memory usage.
    """
    nodes = _build_tries(keys, starts)
    prefix = keys[nodes.first]
    labels = np.arange(len(keys))
    node_labels = _compute_node_labels(nodes, labels)
    left_children = nodes.child[nodes.free != 0]
    stack = [np.column_stack([left_children, left_children + 1])]
    while stack:
        pairs = stack.pop()
        if len(pairs) > _PAIRS_PER_BATCH:
            stack.append(pairs[:-_PAIRS_PER_BATCH])
        a, b = pairs[-_PAIRS_PER_BATCH:].T
        free_mask = nodes.free[a] | nodes.free[b]
        distances = np.bitwise_count((prefix[a] ^ prefix[b]) & ~free_mask)
        is_candidate = (distances <= max_distance) & (node_labels[a] != node_labels[b])

        is_match = is_candidate & (free_mask == 0)
        if is_match.any():
            labels = _union_labels(
                labels, nodes.first[a[is_match]], nodes.first[b[is_match]]
            )
            node_labels = _compute_node_labels(nodes, labels)

        a = a[is_candidate & ~is_match]
        b = b[is_candidate & ~is_match]
        if len(a):
            split_node = np.where(nodes.free[a] >= nodes.free[b], a, b)
            child = nodes.child[split_node]
            other = a + b - split_node
            stack.append(
                np.column_stack([child, other, child + 1, other]).reshape(-1, 2)
            )
    return labels


def _build_tries(keys: np.ndarray, starts: np.ndarray) -> _TrieNodes:
    levels, node_count = [], 0
    first = starts
    last = np.append(starts[1:], len(keys)) - 1
    while len(first):
        free_mask = keys[first] ^ keys[last]
        for shift in (1, 2, 4, 8, 16, 32):
            free_mask |= free_mask >> shift
        is_internal = free_mask != 0
        node_count += len(first)
        levels.append(
            (first, last, free_mask, node_count + 2 * (np.cumsum(is_internal) - 1))
        )

        first = first[is_internal]
        last = last[is_internal]
        middle = _batch_lower_bound(
            keys, keys[last] & ~(free_mask[is_internal] >> 1), first, last
        )
        first = np.column_stack([first, middle]).ravel()
        last = np.column_stack([middle - 1, last]).ravel()
    return _TrieNodes(*map(np.concatenate, zip(*levels)))


def _batch_lower_bound(
    keys: np.ndarray, bounds: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Run a vectorized binary search, assuming ``keys[low] < bounds <= keys[high]``."""
    while (high - low > 1).any():
        middle = (low + high) // 2
        is_below = keys[middle] < bounds
        low = np.where(is_below, middle, low)
        high = np.where(is_below, high, middle)
    return high


def _compute_node_labels(nodes: _TrieNodes, labels: np.ndarray) -> np.ndarray:
    """Return the label shared by each node's keys, or a unique negative value if their labels differ."""
    run_ids = np.cumsum(np.diff(labels, prepend=-1) != 0)
    is_uniform = run_ids[nodes.first] == run_ids[nodes.last]
    return np.where(is_uniform, labels[nodes.first], -1 - np.arange(len(is_uniform)))


def _union_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (labels[left] != labels[right]).any():
        roots = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
