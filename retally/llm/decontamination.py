"""Benchmark contamination detection using an Aho-Corasick automaton.

Documents and benchmark items are normalized the same way: ASCII letters are lowercased, and text is
split on non-alphanumeric ASCII characters. Every word n-gram of an item becomes a pattern in the
automaton, which scans each text once without a shuffle. Matches are mapped back to the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.llm.columns import (
    document_key,
    lower_ascii,
    unique_column_name,
    with_struct_fields,
)
from retally.llm.tasks import map_texts
from retally.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same rule for UTF-8 bytes. Separators become spaces, which preserves byte offsets.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_MATCHES_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, "
    "spans: array<struct<start_word: int, end_word: int, start: int, end: int>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate ``docs`` with the n-grams of ``window_words`` words they share with ``benchmark`` items.

    An item has an ``item_id`` and the text columns ``fields``, such as a question and an answer; a
    non-empty text with fewer words forms a single n-gram. Adds ``n_words``, ``n_hit`` (the number of
    words covered by a match), ``item_ids`` (sorted, as strings), ``contaminated``, and the matched
    ``spans``, each with a zero-based, half-open word range and code point range in ``text``.

    A null text has zero words. Duplicate documents get identical results, duplicate items count
    once, and an item with a null ID matches but is omitted from ``item_ids``. An empty benchmark
    matches nothing.

    An automaton uses up to 50 times the size of its patterns in memory in every Python worker.
    Patterns exceeding ``automaton_bytes`` are sharded across several automata, which gives the same
    result at the cost of one extra scan per additional shard.
    """
    ngrams_df = materialize(_build_benchmark_ngrams(benchmark, fields, window_words))
    total_bytes = ngrams_df.agg(F.sum(F.octet_length("window"))).first()[0] or 0
    num_shards = total_bytes // automaton_bytes + 1
    shard_id = F.pmod(F.xxhash64("window", "item_id"), F.lit(num_shards))
    *other_shards, last_shard = [
        ngrams_df.filter(shard_id == index) for index in range(num_shards)
    ]

    prior_col = unique_column_name(docs, "_earlier")
    scanned_df = with_struct_fields(
        _with_matches(docs, other_shards, prior_col),
        _scan_for_matches(last_shard, F.col(prior_col)),
    )
    return scanned_df.drop(prior_col).withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **kwargs: object
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_contamination` does not flag, unchanged."""
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_contamination(packed_df, benchmark, **kwargs)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )


def _build_benchmark_ngrams(
    benchmark: DataFrame, fields: Sequence[str], ngram_size: int
) -> DataFrame:
    texts_df = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    tokenized_df = texts_df.withColumn(
        "words", F.regexp_extract_all(lower_ascii("text"), F.lit(_WORD_PATTERN), 0)
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - (ngram_size - 1), F.lit(1))
    )
    exploded_df = tokenized_df.filter(F.size("words") > 0).withColumn(
        "start", F.explode(starts)
    )
    ngram = F.array_join(F.slice("words", F.col("start"), ngram_size), " ")
    return exploded_df.select(ngram.alias("window"), "item_id").distinct()


def _with_matches(
    docs: DataFrame, shards: Sequence[DataFrame], output_col: str
) -> DataFrame:
    """Add ``output_col``, an array of the match results from the n-gram ``shards``, or null if none match."""
    null_matches = F.lit(None).cast(f"array<{_MATCHES_SCHEMA}>")
    if not shards:
        return docs.withColumn(output_col, null_matches)
    join_key = unique_column_name(docs, "_document")
    scans = (
        docs.select(
            document_key().alias(join_key),
            _scan_for_matches(shard, null_matches).alias("found"),
        )
        for shard in shards
    )
    hits_df = reduce(DataFrame.union, map(materialize, scans)).filter(
        F.col("found.n_hit") > 0
    )
    matches_df = hits_df.groupBy(join_key).agg(F.collect_set("found").alias(output_col))
    return (
        docs.withColumn(join_key, document_key())
        .join(matches_df, join_key, "left")
        .drop(join_key)
    )


def _scan_for_matches(ngrams_df: DataFrame, prior_matches: Column) -> Column:
    """Match the n-grams against ``text`` and merge the result with the ``prior_matches`` array."""
    broadcast_automaton = ngrams_df.sparkSession.sparkContext.broadcast(
        _build_automaton(ngrams_df)
    )

    def scan(
        text: bytes, prior_results: list[dict] | None
    ) -> tuple[int, int, list[str], list[tuple]]:
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        ranges, item_ids = _find_matches(broadcast_automaton.value, words)
        for result in prior_results or ():
            ranges += [
                (span["start_word"], span["end_word"]) for span in result["spans"]
            ]
            item_ids.update(result["item_ids"])
        spans = _locate_spans(ranges, text, normalized) if ranges else []
        return (
            len(words),
            sum(end - start for start, end, _, _ in spans),
            sorted(item_ids - {None}),
            spans,
        )

    return map_texts(scan, _MATCHES_SCHEMA, "text", prior_matches)


def _encode_pattern(words: Sequence[bytes]) -> str:
    """Join words into a string with one character per byte, space-padded so only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(ngrams_df: DataFrame) -> ahocorasick.Automaton:
    item_ids_by_ngram = defaultdict(list)
    for ngram, item_id in ngrams_df.collect():
        item_ids_by_ngram[ngram].append(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        words = ngram.encode().split()
        automaton.add_word(_encode_pattern(words), (len(words), item_ids))
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> tuple[list[tuple[int, int]], set[str]]:
    """Return the word range of every match and the set of matched item IDs."""
    ranges, matched_ids = [], set()
    encoded_text = _encode_pattern(words)
    word_offset, char_offset = 0, 0
    for end, (length, item_ids) in (
        automaton.iter(encoded_text) if len(automaton) else ()
    ):
        word_offset += encoded_text.count(" ", char_offset, end)
        char_offset = end
        ranges.append((word_offset - length, word_offset))
        matched_ids.update(item_ids)
    return ranges, matched_ids


def _locate_spans(
    ranges: list[tuple[int, int]], text: bytes, normalized: bytes
) -> list[tuple]:
    """Merge overlapping or adjacent word ranges and map them to code point offsets in the original text."""
    byte_starts, byte_ends = _find_run_boundaries(
        np.frombuffer(normalized, np.uint8) != ord(" ")
    )
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(byte_starts) + 1) for bounds in zip(*ranges)
    )
    start_words, end_words = _find_run_boundaries(
        np.cumsum(start_counts - end_counts) > 0
    )
    # Every byte starts a code point, except UTF-8 continuation bytes (10xxxxxx).
    code_point_offsets = np.append(
        0, np.cumsum(np.frombuffer(text, np.uint8) >> 6 != 0b10)
    )
    starts = code_point_offsets[byte_starts[start_words]]
    ends = code_point_offsets[byte_ends[end_words - 1]]
    return list(
        zip(start_words.tolist(), end_words.tolist(), starts.tolist(), ends.tolist())
    )


def _find_run_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return the start (inclusive) and end (exclusive) indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
