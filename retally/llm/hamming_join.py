"""Exact Hamming-distance self-join of 64-bit fingerprints using binary tries.

Trie nodes are traversed in pairs, and a pair is pruned as soon as the Hamming distance between its
prefixes exceeds the threshold. Little can be pruned near the root, so the bits are split into
blocks and one trie is built for each combination of leading blocks. Any two fingerprints within the
threshold match exactly on the leading blocks of at least one trie. Traversal therefore starts below
those blocks, in subtries that can be processed by separate tasks.

A subtrie too large for one task, e.g. due to a large cluster of near-duplicates, is expanded with
joins a few bits at a time until its node pairs are small enough. No matches are lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retally.llm.trie import cluster_keys
from retally.operators.lookup import salted_join
from retally.scratch import materialize

_FINGERPRINT_BITS = 64
_BITS_PER_JOIN = 6
# Above this size, traversing a subtrie costs more than shuffling the extra tries needed to shrink it.
_TARGET_SUBTRIE_ROWS = 2048
_NODE_KEYS = ["trie", "node"]
# Each traversal covers one node and one chunk of the smaller nodes paired with it.
_TRAVERSAL_KEYS = ["trie", "depth", "home", "part"]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    leading_blocks: int | None = None,
    max_node_rows: int = 50_000,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance``.

    The input holds distinct ``fingerprint`` values. Each traversal emits at most one edge per
    fingerprint, regardless of how many pairs match. The last two arguments only affect partitioning:
    more ``leading_blocks`` give more and smaller subtries, and no traversal processes more than three
    times ``max_node_rows`` rows.
    """
    leading_blocks = leading_blocks or choose_leading_block_count(
        fingerprints.count(), max_distance
    )
    permutations = _block_permutations(max_distance, leading_blocks)
    depth = min(
        sum(map(len, permutation[:leading_blocks])) for permutation in permutations
    )
    keys = F.array(
        *(
            _permute_bits(F.col("fingerprint"), permutation)
            for permutation in permutations
        )
    )
    leaves = _place(
        fingerprints.select("fingerprint", F.posexplode(keys).alias("trie", "key")),
        depth,
    )

    nodes = materialize(
        leaves.groupBy(_NODE_KEYS).count().filter(F.col("count") > max_node_rows)
    )
    small_node_leaves = (
        _join_leaves_to_nodes(leaves, nodes, nodes, "left")
        .filter(F.isnull("count"))
        .drop("count")
    )
    traversals = [
        small_node_leaves.withColumns(
            {"home": F.col("node"), "part": F.lit(0), "depth": F.lit(depth)}
        )
    ]
    pairs = nodes.select("trie", F.col("node").alias("a"), F.col("node").alias("b"))
    while not pairs.isEmpty():
        active_nodes = pairs.select(
            "trie", F.explode(F.array("a", "b")).alias("node")
        ).distinct()
        step_bits = min(_BITS_PER_JOIN, _FINGERPRINT_BITS - depth)
        depth += step_bits
        leaves = materialize(
            _place(_join_leaves_to_nodes(leaves, active_nodes, nodes), depth)
        )
        nodes = materialize(leaves.groupBy(_NODE_KEYS).count())
        pairs = materialize(_expand_child_pairs(pairs, nodes, step_bits, max_distance))
        fits_in_task = F.greatest("a_rows", "b_rows") <= max_node_rows
        traversals.append(
            _join_leaves_to_nodes(
                leaves,
                _partition_node_pairs(pairs.filter(fits_in_task), max_node_rows),
                nodes,
            ).withColumn("depth", F.lit(depth))
        )
        pairs = pairs.filter(~fits_in_task)
    return _walk(reduce(DataFrame.unionByName, traversals), max_distance).distinct()


def choose_leading_block_count(fingerprint_count: int, max_distance: int) -> int:
    """Return the fewest leading blocks (two to four) that keep the expected subtrie size within the target."""
    for blocks in (2, 3):
        if (
            fingerprint_count >> (_FINGERPRINT_BITS * blocks // (blocks + max_distance))
            <= _TARGET_SUBTRIE_ROWS
        ):
            return blocks
    return 4


def _block_permutations(max_distance: int, leading_blocks: int) -> list[list[range]]:
    """Return bit block permutations such that any ``max_distance`` bit flips miss the leading blocks of at least one."""
    num_blocks = max_distance + leading_blocks
    if max_distance < 0 or leading_blocks < 1 or num_blocks > _FINGERPRINT_BITS:
        raise ValueError(
            f"cannot cut {_FINGERPRINT_BITS} bits into {max_distance} + {leading_blocks} blocks"
        )
    blocks = [
        range(*bounds)
        for bounds in pairwise(
            _FINGERPRINT_BITS * i // num_blocks for i in range(num_blocks + 1)
        )
    ]
    return [
        [*leading, *(block for block in blocks if block not in leading)]
        for leading in combinations(blocks, leading_blocks)
    ]


def _permute_bits(bits: Column, blocks: Sequence[range]) -> Column:
    key, offset = F.lit(0).cast("bigint"), 0
    for block in blocks:
        left_aligned = F.shiftleft(
            F.shiftrightunsigned(bits, block.start), _FINGERPRINT_BITS - len(block)
        )
        key = key.bitwiseOR(F.shiftrightunsigned(left_aligned, offset))
        offset = offset + len(block)
    return key


def _place(leaves: DataFrame, depth: int) -> DataFrame:
    return leaves.withColumn(
        "node", F.shiftrightunsigned("key", _FINGERPRINT_BITS - depth)
    )


def _join_leaves_to_nodes(
    leaves: DataFrame, nodes: DataFrame, counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``leaves`` to ``nodes`` on the node keys, salting the keys that ``counts`` shows to be skewed."""
    keyed_leaves, keyed_nodes, counts = (
        df.withColumn("place", F.struct(_NODE_KEYS)).drop(*_NODE_KEYS)
        for df in (leaves, nodes, counts)
    )
    return (
        salted_join(
            keyed_leaves, keyed_nodes, "place", how, counts.select("place", "count")
        )
        .select("place.*", "*")
        .drop("place")
    )


def _expand_child_pairs(
    pairs: DataFrame, nodes: DataFrame, step_bits: int, max_distance: int
) -> DataFrame:
    """Expand each pair by ``step_bits`` bits and return the child pairs ``a <= b`` within ``max_distance``."""
    children = nodes.withColumn("parent", F.shiftrightunsigned("node", step_bits))
    child_pairs = pairs.select(
        "trie", F.col("a").alias("a_parent"), F.col("b").alias("b_parent")
    )
    for side in ("a", "b"):
        parent_col = f"{side}_parent"
        child_pairs = child_pairs.join(
            children.toDF("trie", side, f"{side}_rows", parent_col),
            ["trie", parent_col],
        )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return child_pairs.filter(
        (F.col("a") <= F.col("b")) & (distance <= max_distance)
    ).drop("a_parent", "b_parent")


def _partition_node_pairs(pairs: DataFrame, max_node_rows: int) -> DataFrame:
    """Group pairs by their larger node (``home``) and split its smaller nodes (``guest``) into bounded chunks."""
    a_is_larger = F.col("a_rows") >= F.col("b_rows")
    oriented_pairs = pairs.select(
        "trie",
        F.when(a_is_larger, F.col("a")).otherwise(F.col("b")).alias("home"),
        F.when(a_is_larger, F.col("b")).otherwise(F.col("a")).alias("guest"),
        F.least("a_rows", "b_rows").alias("rows"),
    )
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy("trie", "home").orderBy("guest")
    )
    chunked_pairs = oriented_pairs.withColumn(
        "part", F.floor(cumulative_rows / max_node_rows)
    )
    return chunked_pairs.select(
        "trie", "home", "part", F.explode(F.array("home", "guest")).alias("node")
    ).distinct()


def _walk(leaves: DataFrame, max_distance: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, start_offsets in _rebatch_by_traversal(batches):
            fingerprints = batch["fingerprint"].to_numpy()
            labels = cluster_keys(
                batch["key"].to_numpy().view(np.uint64), start_offsets, max_distance
            )
            # Link to the cluster minimum so that tries that find the same cluster emit identical edges.
            cluster_min = fingerprints.copy()
            np.minimum.at(cluster_min, labels, fingerprints)
            has_edge = fingerprints != cluster_min[labels]
            yield pa.record_batch(
                {"a": cluster_min[labels][has_edge], "b": fingerprints[has_edge]}
            )

    partitioned = leaves.select(*_TRAVERSAL_KEYS, "key", "fingerprint").repartition(
        *_TRAVERSAL_KEYS
    )
    return partitioned.sortWithinPartitions(*_TRAVERSAL_KEYS, "key").mapInArrow(
        find_edges, "a bigint, b bigint"
    )


def _rebatch_by_traversal(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Re-split sorted batches at traversal boundaries, yielding each batch with its traversals' start offsets."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        key_changed = np.any(
            [np.diff(buffer[name].to_numpy()) != 0 for name in _TRAVERSAL_KEYS], axis=0
        )
        start_offsets = np.flatnonzero(np.append(True, key_changed))
        if len(start_offsets) > 1:
            yield buffer.slice(0, start_offsets[-1]), start_offsets[:-1]
            buffer = buffer.slice(start_offsets[-1])
    if buffer:
        yield buffer, np.zeros(1, int)
