"""Corpus-wide deduplication of repeated passages of three or more lines.

Each sliding window of lines is hashed, and only the hashes are grouped to find each window's first
occurrence. Lines covered by later occurrences are merged into spans and removed. The texts are
shuffled once, for the join with their spans. Implemented entirely with Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.llm.columns import (
    document_key,
    has_word,
    evaluate_once,
    unique_column_name,
    with_struct_fields,
)
from retally.llm.measures import window_hashes
from retally.operators.lookup import salted_join
from retally.scratch import materialize

_SPANS_SCHEMA = "array<struct<first: int, last: int>>"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate line windows from ``text``, keeping the first by ``doc_id`` and then position.

    Lines are split on ``\\n``, trimmed of surrounding whitespace and compared by 128-bit hashes.
    Blank lines are excluded from windows and are removed only when they fall inside a removed span.
    Adds ``n_lines``, ``n_removed`` and ``removed_spans``; each span has its zero-based ``first``
    and ``last`` line number.

    A null text stays null and has zero lines, a text shorter than one window is never changed, and
    a fully duplicated text becomes blank. Rows with the same id and text are treated as one document
    and get identical results. Null ids sort first.
    """
    key_col = unique_column_name(docs, "_document")
    spans_col = unique_column_name(docs, "_spans")
    # Use a shuffle hash join on the spans to avoid sorting the texts.
    spans_df = (
        _find_repeated_spans(docs, window_lines)
        .toDF(key_col, spans_col)
        .hint("shuffle_hash")
    )
    joined_df = docs.withColumn(key_col, document_key()).join(spans_df, key_col, "left")
    removed_spans = F.coalesce(spans_col, F.array().cast(_SPANS_SCHEMA))
    return with_struct_fields(
        joined_df,
        evaluate_once(
            F.split("text", "\n"), lambda lines: _remove_spans(lines, removed_spans)
        ),
    ).drop(key_col, spans_col)


def _find_repeated_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the document key and the spans to remove for each document with duplicate windows."""
    # Select the key first: in the same select as the generator, it would be recomputed from the
    # full text for every window.
    keyed_df = docs.select(document_key().alias("document"), "text")
    windows_df = materialize(
        keyed_df.select(
            "document", F.inline(_build_line_windows(F.col("text"), window_lines))
        )
    )
    occurrence = F.struct("document", "at")
    window_counts_df = windows_df.groupBy("window").agg(
        F.min(occurrence).alias("origin"), F.count("*").alias("count")
    )
    repeated_df = materialize(window_counts_df.filter(F.col("count") > 1))

    matched_df = salted_join(
        windows_df,
        repeated_df.drop("count"),
        "window",
        counts=repeated_df.drop("origin"),
    )
    duplicates_by_doc = matched_df.filter(occurrence != F.col("origin")).groupBy(
        "document"
    )
    sorted_windows = F.sort_array(F.collect_set(F.struct("at", "first", "last")))
    return materialize(
        duplicates_by_doc.agg(
            evaluate_once(
                sorted_windows, lambda windows: _merge_windows(windows, window_lines)
            ).alias("spans")
        )
    )


def _build_line_windows(text: Column, width: int) -> Column:
    """Build an array of sliding windows over the non-blank lines.

    Each struct has the ``window`` hash, its index ``at`` among the non-blank lines, and its
    ``first`` and ``last`` line number in the original text.
    """

    def to_numbered_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(" \t\v\f\r")).alias("content"),
            line_number.alias("number"),
        )

    def build_windows(lines: Column) -> Column:
        hash_halves = [window_hashes(lines["content"], width, seed) for seed in (0, 1)]
        hashes = F.zip_with(
            *hash_halves,
            lambda high, low: F.struct(high.alias("high"), low.alias("low")),
        )

        def to_window_struct(window_hash: Column, index: Column) -> Column:
            first = lines[index]["number"]
            last = lines[index + (width - 1)]["number"]
            return F.struct(
                window_hash.alias("window"),
                index.alias("at"),
                first.alias("first"),
                last.alias("last"),
            )

        return F.transform(hashes, to_window_struct)

    return evaluate_once(
        F.filter(
            F.transform(F.split(text, "\n"), to_numbered_line),
            lambda line: has_word(line["content"]),
        ),
        build_windows,
    )


def _merge_windows(windows: Column, width: int) -> Column:
    """Merge sorted windows that overlap or are adjacent into spans."""

    def find_boundary_windows(direction: int) -> Column:
        def is_boundary(window: Column, index: Column) -> Column:
            gap = F.abs(F.get(windows, index + direction)["at"] - window["at"])
            return F.coalesce(gap > width, F.lit(True))

        return F.filter(windows, is_boundary)

    return F.zip_with(
        find_boundary_windows(-1)["first"], find_boundary_windows(1)["last"], _make_span
    )


def _make_span(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def _remove_spans(lines: Column, spans: Column) -> Column:
    line_count = F.coalesce(F.array_size(lines), F.lit(0))
    previous_ends = F.array_prepend(spans["last"], -1)
    next_starts = F.array_append(spans["first"], line_count)
    gaps = F.zip_with(
        previous_ends, next_starts, lambda last, first: _make_span(last + 1, first - 1)
    )
    gaps = F.filter(gaps, lambda gap: gap["first"] <= gap["last"])
    retained_line_numbers = F.flatten(
        F.transform(gaps, lambda gap: F.sequence(gap["first"], gap["last"]))
    )
    deduplicated_text = F.array_join(
        F.transform(retained_line_numbers, lambda line_number: lines[line_number]), "\n"
    )
    removed_count = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["last"] - span["first"] + 1
    )
    return F.struct(
        F.when(F.size(spans) > 0, deduplicated_text)
        .otherwise(F.col("text"))
        .alias("text"),
        line_count.cast("bigint").alias("n_lines"),
        removed_count.cast("bigint").alias("n_removed"),
        spans.alias("removed_spans"),
    )
