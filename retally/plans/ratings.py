"""Book ratings: JSON ``user_id``, ``book_id`` and ``rating``, where a missing or null rating is a delete.

Each user-book pair has at most one *live* rating, set by its latest action in arrival order.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.functions import json_fields
from retally.operators import changelog
from retally.operators.payloads import MISSING_FIELD, with_payload
from retally.operators.ranking import top_n

USER_BOOK_KEY = ["user_id", "book_id"]
FIELDS = [*USER_BOOK_KEY, "rating"]

RATE = "rate"
DELETE = "delete"
BAD_RATING = "bad_rating"


def decode_actions(log: DataFrame) -> DataFrame:
    """Add each record's ``status``, its rejection ``reason`` if any, and the fields that can be parsed.

    Ids are kept as exact strings. ``rating`` is the number as a string, so 4 and 4.0 stay distinct, and
    ``points`` is the number truncated toward zero; the range is not validated. Both are null for a delete.
    """
    return with_payload(log, FIELDS).select(*log.columns, *_build_decoded_columns())


@cache
def _build_decoded_columns() -> tuple[Column, ...]:
    user, book, rating = (F.col("payload")[name] for name in FIELDS)
    is_missing = json_fields.is_absent_or_null
    has_rating = json_fields.is_number(rating)
    reason = F.coalesce(
        "unreadable",
        F.when(is_missing(user) | is_missing(book), MISSING_FIELD),
        F.when(~has_rating & ~is_missing(rating), BAD_RATING),
    )
    return (
        F.coalesce(reason, F.when(has_rating, RATE).otherwise(DELETE)).alias("status"),
        reason.alias("reason"),
        F.when(~is_missing(user), json_fields.token_to_text(user)).alias("user_id"),
        F.when(~is_missing(book), json_fields.token_to_text(book)).alias("book_id"),
        F.when(has_rating, json_fields.normalize_number_text(rating)).alias("rating"),
        F.when(has_rating, json_fields.truncate_to_integer(rating)).alias("points"),
    )


def actions(decoded_df: DataFrame) -> DataFrame:
    """Filter decoded records to the valid actions: ratings and deletes."""
    valid_df = decoded_df.filter(F.col("reason").isNull())
    return valid_df.select("seq", "ts", *USER_BOOK_KEY, "rating", "points", "value")


def record_key() -> Column:
    """Return a user-book pair's output record key. Never group by it: hyphenated ids can collide."""
    return F.concat("user_id", F.lit("-"), "book_id")


def record_value() -> Column:
    """Return an action's original payload, or null (a tombstone) for a delete."""
    return F.when(F.col("points").isNotNull(), F.col("value"))


def build_rating_changelog(valid_df: DataFrame) -> DataFrame:
    """Build a changelog keyed by user and book, with deletes as tombstones (null values)."""
    key = record_key().alias("record_key")
    value = record_value().alias("record_value")
    return valid_df.select("seq", "ts", *USER_BOOK_KEY, key, value)


def get_live_ratings(valid_df: DataFrame, value_col: str = "rating") -> DataFrame:
    """Return one row per live rating, with its ``seq`` and ``value_col`` (``rating`` or ``points``)."""
    return changelog.get_live_rows(
        valid_df.select(*USER_BOOK_KEY, value_col, "seq"), USER_BOOK_KEY, value_col
    )


def compute_distribution(valid_df: DataFrame) -> DataFrame:
    """Count live ratings per rating string. Values with no live ratings left are kept with a count of 0."""
    return changelog.count_live_values(valid_df, USER_BOOK_KEY, "rating")


def compute_statistics(valid_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the count, sum and average of the live points per ``user_id`` or ``book_id``."""
    return changelog.aggregate_live_values(
        valid_df, USER_BOOK_KEY, [group_col], "points"
    )


def get_top_rated_books(
    valid_df: DataFrame, size: int = 100, min_ratings: int = 10
) -> DataFrame:
    """Return the top books by average rating, among those with at least ``min_ratings`` live ratings."""
    books_df = compute_statistics(valid_df, "book_id").filter(
        F.col("count") >= min_ratings
    )
    sort_order = [
        F.try_divide("sum", "count").desc(),
        F.desc("count"),
        F.asc("book_id"),
    ]
    return top_n(books_df, sort_order, size).select(
        "position", "book_id", "count", "average"
    )
