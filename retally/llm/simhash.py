"""Near-duplicate detection using SimHash (Charikar, STOC 2002) over word shingles."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.llm.hamming_join import find_spanning_edges
from retally.llm.tasks import map_texts
from retally.operators.components import connected_components
from retally.operators.lookup import salted_join
from retally.scratch import materialize

_HASH_SEED = 42
# Each unpacked bit takes one byte, so long texts are processed in batches to bound memory use.
_HASHES_PER_BATCH = 1 << 15


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, duplicates included.
    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is a single shingle; a null or blank text has fingerprint 0.
    """

    def compute_fingerprint(text_bytes: bytes) -> int:
        words = text_bytes.lower().split()
        shifted_words = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    return map_texts(compute_fingerprint, "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, **join_options: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its group.

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    ``max_distance``. Fingerprints are deduplicated before the search, so any number of exact copies
    costs one entry. Null and blank texts are matched like any other. Duplicate rows are all returned.
    Rows with a null id are grouped too, but a null id is never chosen as the group's minimum.
    ``join_options`` are passed to :func:`retally.llm.hamming_join.find_spanning_edges`.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct_df = materialize(_min_doc_id_by_key(fingerprints_df, "fingerprint"))
    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance, **join_options)
    )
    labelled_df = distinct_df.join(
        components_df.toDF("fingerprint", "label"), "fingerprint", "left"
    )
    labelled_df = materialize(
        labelled_df.withColumn("label", F.coalesce("label", "fingerprint"))
    )

    groups_df = materialize(_min_doc_id_by_key(labelled_df, "label"))
    component_ids_df = groups_df.select("label", F.col("doc_id").alias("component_id"))
    component_lookup_df = salted_join(
        labelled_df.select("fingerprint", "label"),
        component_ids_df,
        "label",
        counts=groups_df.drop("doc_id"),
    )
    result_df = salted_join(
        fingerprints_df,
        component_lookup_df,
        "fingerprint",
        counts=distinct_df.drop("doc_id"),
    )
    return result_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs``, keeping only the minimum id of each near-duplicate group.

    Duplicate rows are kept or dropped together. Rows with a null id are always kept.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids_df = materialize(
        groups_df.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    # Use a shuffle hash join on the ids to avoid sorting the texts.
    return docs.join(
        duplicate_ids_df.hint("shuffle_hash"),
        docs["doc_id"] == duplicate_ids_df["doc_id"],
        "anti",
    )


def _min_doc_id_by_key(df: DataFrame, key_col: str) -> DataFrame:
    return df.groupBy(key_col).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")
    )
