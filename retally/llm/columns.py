"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    """Replace a null ``text`` with the empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split ``text`` on ASCII whitespace. A null text yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(f"{_WORD_CHAR_PATTERN}+"), 0)


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains any character other than ASCII whitespace."""
    return text.rlike(_WORD_CHAR_PATTERN)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Return a join key that sorts by ``doc_id`` and tolerates null or duplicate IDs."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row.

    An expression referenced inside an array function's lambda is otherwise re-evaluated for every
    element, which makes processing a long text quadratic.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_name = unique_column_name(df, "_record")
    staged_df = df.withColumn(temp_name, struct_col)
    fields = staged_df.schema[temp_name].dataType.names
    return staged_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
