"""Favourite colours: lines of ``user,colour``, where a user's new choice replaces the old."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retally.functions.clock import to_utc_date
from retally.operators import changelog
from retally.operators.payloads import NULL_VALUE

# The colours that a user may choose.
COLOURS = ("red", "green", "blue")

NO_COLOUR = "no_colour"
USER_KEYS = ["user_name"]


def decode_lines(log: DataFrame) -> DataFrame:
    """Add the first two fields verbatim as ``user_name`` and ``colour``, and a ``reason`` if rejected.

    Lines with no comma or at most three characters get a null colour and are skipped, not rejected.
    Null lines and longer lines with only commas after the user name are rejected.
    """
    line = F.col("value")
    has_fields = line.contains(",") & (F.length(line) > 3)
    is_missing_colour = has_fields & line.endswith(",") & line.rlike(r"\A[^,]*+,++\z")
    return log.withColumns(
        {
            "user_name": F.substring_index(line, ",", 1),
            "colour": F.when(
                has_fields, F.substring_index(F.substring_index(line, ",", 2), ",", -1)
            ),
            "reason": F.when(line.isNull(), NULL_VALUE).when(
                is_missing_colour, NO_COLOUR
            ),
        }
    )


def choices(
    decoded_df: DataFrame, allowed_colours: Sequence[str] = COLOURS
) -> DataFrame:
    """Keep lines that exactly match an allowed colour; other lines do not change a user's choice."""
    is_valid = F.col("reason").isNull() & F.col("colour").isin(*allowed_colours)
    return decoded_df.filter(is_valid).select("seq", "ts", "user_name", "colour")


def get_current_colours(choices_df: DataFrame) -> DataFrame:
    """Return each user's latest choice in arrival order."""
    return changelog.get_latest_records(
        choices_df.select("user_name", "colour", "seq"), USER_KEYS
    )


def colour_counts(choices_df: DataFrame) -> DataFrame:
    """Count users by current colour. Previously chosen colours with no users are kept with count 0."""
    return changelog.count_live_values(choices_df, USER_KEYS, "colour")


def colour_count_history(choices_df: DataFrame) -> DataFrame:
    """Return each colour's user count after every update."""
    return changelog.live_value_count_history(choices_df, USER_KEYS, "colour")


def compute_daily_flows(
    choices_df: DataFrame, allowed_colours: Sequence[str] = COLOURS
) -> DataFrame:
    """Compute each colour's end-of-day ``users``, gains and losses for every UTC day with activity."""
    changes_df = changelog.compute_daily_changes(
        choices_df.withColumn("day", to_utc_date(F.col("ts"))), USER_KEYS, "colour"
    )
    transitions_df = (
        changes_df.groupBy("day", "before", "after")
        .count()
        .withColumn("colour", F.explode(F.lit(list(allowed_colours))))
    )
    matches_before, matches_after = (
        F.col(column).eqNullSafe(F.col("colour")) for column in ("before", "after")
    )
    flows_df = transitions_df.groupBy("day", "colour").agg(
        F.sum(
            F.when(matches_after & ~matches_before, F.col("count")).otherwise(0)
        ).alias("gained"),
        F.sum(
            F.when(matches_before & ~matches_after, F.col("count")).otherwise(0)
        ).alias("lost"),
    )
    user_count = F.sum(F.col("gained") - F.col("lost")).over(
        Window.partitionBy("colour").orderBy("day")
    )
    distinct_colours_df = choices_df.select("colour").distinct()
    return flows_df.join(distinct_colours_df, "colour").select(
        "day", "colour", user_count.alias("users"), "gained", "lost"
    )
