"""Counts that describe a text, as SQL expressions that are at worst n log n in its length.

A measure gets the text, never null, and the array of its words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from retally.llm.columns import has_word, evaluate_once

Measure = Callable[[Column, Column], Column]

_WINDOW_WORDS = 8


def word_count(text: Column, words: Column) -> Column:
    """The number of words."""
    return F.size(words).cast("bigint")


def word_characters(text: Column, words: Column) -> Column:
    """The code points in all words."""
    return F.length(F.concat_ws("", words)).cast("bigint")


def symbols(text: Column, words: Column) -> Column:
    """The characters that are typical of markup and spam."""
    return _count_matches(text, "[#*$%&|<>]")


def capital_runs(text: Column, words: Column) -> Column:
    """The runs of two or more capital letters."""
    return _count_matches(text, r"\p{Lu}{2,}")


def words_with_letters(text: Column, words: Column) -> Column:
    """The words that hold a letter."""
    return _count_matches(text, r"\p{L}\S*")


def duplicate_lines(text: Column, words: Column) -> Column:
    """The lines that have a word and equal an earlier line."""
    worded = F.filter(F.split(text, "\n"), has_word)
    return evaluate_once(
        worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("bigint")


def repeated_words(text: Column, words: Column) -> Column:
    """The words inside any run of eight that the text has twice or more, the first time included.

    Runs are compared by 64-bit hashes.
    """

    def covered(windows: Column) -> Column:
        all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
        places = F.transform(
            windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))
        )
        return F.when(all_differ, 0).otherwise(
            evaluate_once(
                evaluate_once(F.sort_array(places), _find_repeated_starts),
                _count_covered_words,
            )
        )

    return evaluate_once(window_hashes(words, _WINDOW_WORDS), covered).cast("bigint")


def window_hashes(items: Column, width: int, seed: int = 0) -> Column:
    """A 64-bit hash of every ``width`` consecutive items, built by doubling shorter windows."""

    def widen(hashes: Column, shift: int) -> Column:
        def pair_up(bound: Column) -> Column:
            count = F.greatest(F.size(bound) - shift, F.lit(0))
            halves = F.slice(bound, 1, count), F.slice(bound, shift + 1, count)
            return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

        return evaluate_once(hashes, pair_up)

    hashes, covered = F.transform(items, lambda item: F.xxhash64(F.lit(seed), item)), 1
    while covered < width:
        shift = min(covered, width - covered)
        hashes, covered = widen(hashes, shift), covered + shift
    return hashes


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def _find_repeated_starts(places: Column) -> Column:
    """Of places sorted by window, the rising positions of those that equal a neighbour."""

    def repeats(place: Column, at: Column) -> Column:
        before = F.get(places, at - 1)
        after = F.get(places, at + 1)
        return (place["window"] == before["window"]) | (
            place["window"] == after["window"]
        )

    return F.sort_array(F.filter(places, repeats)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words up to the next one's start, or all of its own."""
    added = F.transform(
        starts,
        lambda start, at: F.least(F.get(starts, at + 1) - start, F.lit(_WINDOW_WORDS)),
    )
    return F.aggregate(added, F.lit(0), lambda total, words: total + words)
