"""A blocked Bloom filter (Putze, Sanders and Singler, WEA 2007) stored as a table with one row per block.

Each key hashes to one 512-bit block and sets one bit in each of its eight words, so building the
filter takes a single aggregation and a probe reads a single row. At 16 bits per key the false
positive rate is about 0.1%. There are no false negatives.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.operators.lookup import salted_join
from retally.scratch import materialize

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


class BloomFilter(NamedTuple):
    """A sparse Bloom filter: ``blocks`` holds only the non-empty blocks out of ``block_count``."""

    blocks: DataFrame
    block_count: int


def build_bloom_filter(keys_df: DataFrame, bits_per_key: int = 16) -> BloomFilter:
    """Build a Bloom filter over the ``key`` column, sized by the row count."""
    block_count = keys_df.count() * bits_per_key // (8 * _BLOCK_BYTES) + 1
    word_aggs = [
        F.bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, _bit_masks())
    ]
    return BloomFilter(
        materialize(keys_df.groupBy(_block_index(block_count)).agg(*word_aggs)),
        block_count,
    )


def probe_bloom_filter(
    probe_df: DataFrame, bloom: BloomFilter, broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Return the rows whose ``key`` may be in the filter.

    Filters of up to ``broadcast_bytes`` are broadcast. Larger ones use a shuffle join on the block
    index, with hot blocks salted to mitigate skew.
    """
    indexed_df = probe_df.select("*", _block_index(bloom.block_count))
    if bloom.block_count * _BLOCK_BYTES <= broadcast_bytes:
        joined_df = indexed_df.join(F.broadcast(bloom.blocks), "_block")
    else:
        joined_df = salted_join(indexed_df, bloom.blocks, "_block")
    bit_checks = [
        F.col(word).bitwiseAND(mask) != 0
        for word, mask in zip(_WORD_COLUMNS, _bit_masks())
    ]
    return joined_df.filter(reduce(lambda acc, check: acc & check, bit_checks)).select(
        probe_df.columns
    )


def _block_index(block_count: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(block_count)).alias("_block")


def _bit_masks() -> list[Column]:
    """Return the key's single-bit mask for each word, each derived from six bits of a second hash."""
    key_hash = F.xxhash64(F.lit("bits"), "key")
    positions = [
        F.shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63)
        for index in range(len(_WORD_COLUMNS))
    ]
    return [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
        for position in positions
    ]
