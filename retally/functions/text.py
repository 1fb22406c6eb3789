"""Tokenization of lines into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_locale_independent(text: Column) -> Column:
    """Lowercase using Unicode rules only. Plain ``lower`` depends on the JVM locale (e.g. Turkish)."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def words(line: Column) -> Column:
    """Lowercase the line and split it on each space; tabs and punctuation are not delimiters.

    Leading and interior empty tokens are kept, and trailing ones are dropped. An empty line yields
    one empty token; a null line or a line of only spaces yields null.
    """
    trimmed = F.rtrim(line)
    return F.when(
        (trimmed != "") | (line == ""), F.split(lower_locale_independent(trimmed), " ")
    )
