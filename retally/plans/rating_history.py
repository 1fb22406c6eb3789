"""History of ratings and their statistics: changelogs, versions, snapshots and conflicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retally.functions.clock import to_utc_date
from retally.functions.numbers import safe_divide
from retally.operators import changelog
from retally.operators.running import with_running_aggregates, with_next, with_previous
from retally.plans.ratings import USER_BOOK_KEY, record_key
from retally.scratch import table_chain

NO_RATING = "none"


def build_retractions(valid_df: DataFrame) -> DataFrame:
    """Convert actions to signed changes for incrementally maintaining counts and sums of live ratings."""
    return changelog.to_signed_changes(valid_df, USER_BOOK_KEY, "rating")


def compute_distribution_history(valid_df: DataFrame) -> DataFrame:
    """Return every update to the live count of each rating string."""
    return changelog.live_value_count_history(valid_df, USER_BOOK_KEY, "rating")


def compute_statistics_history(valid_df: DataFrame) -> DataFrame:
    """Return the user's and the book's running count, sum and average after each action is fully applied.

    No-op deletes produce no row.
    """
    count_delta, sum_delta = compute_count_and_sum_deltas(
        F.col("before"), F.col("points")
    )
    metric_cols = []
    with table_chain() as release_previous_tables:
        lagged_df = with_previous(
            valid_df.select("seq", *USER_BOOK_KEY, "points"),
            USER_BOOK_KEY,
            {"before": "points"},
        )
        history_df = lagged_df.filter(
            F.coalesce("before", "points").isNotNull()
        ).select(
            "seq",
            *USER_BOOK_KEY,
            count_delta.alias("count_change"),
            sum_delta.alias("sum_change"),
        )
        for entity in ("user", "book"):
            count_col, sum_col = f"{entity}_count", f"{entity}_sum"
            aggregates = {
                count_col: (F.sum, F.col("count_change")),
                sum_col: (F.sum, F.col("sum_change")),
            }
            history_df = with_running_aggregates(
                history_df, [f"{entity}_id"], aggregates
            )
            metric_cols += [
                count_col,
                sum_col,
                safe_divide(F.col(sum_col), F.col(count_col)).alias(
                    f"{entity}_average"
                ),
            ]
            release_previous_tables()
    return history_df.select("seq", *USER_BOOK_KEY, *metric_cols)


def build_rating_versions(valid_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table of ratings, each with its validity range ``[from_seq, to_seq)`` and ``state``."""
    lead_cols = {"to_seq": "seq", "next_rating": "rating"}
    lead_df = with_next(
        valid_df.select("seq", *USER_BOOK_KEY, "rating"), USER_BOOK_KEY, lead_cols
    )
    state = (
        F.when(F.col("to_seq").isNull(), "live")
        .when(F.col("next_rating").isNull(), "deleted")
        .otherwise("replaced")
    )
    return lead_df.filter(F.col("rating").isNotNull()).select(
        F.col("seq").alias("from_seq"),
        *USER_BOOK_KEY,
        "rating",
        "to_seq",
        state.alias("state"),
    )


def get_ratings_as_of(versions_df: DataFrame, seq: int) -> DataFrame:
    """Return the live ratings as of record ``seq``, inclusive, from :func:`build_rating_versions` output."""
    is_live = (F.col("from_seq") <= seq) & (
        F.col("to_seq").isNull() | (F.col("to_seq") > seq)
    )
    return versions_df.filter(is_live).select(
        *USER_BOOK_KEY, "rating", F.col("from_seq").alias("seq")
    )


def compute_transition_matrix(valid_df: DataFrame) -> DataFrame:
    """Count the actions and distinct users for each transition from one rating string to another."""
    lagged_df = with_previous(
        valid_df.select("seq", *USER_BOOK_KEY, "rating"),
        USER_BOOK_KEY,
        {"before": "rating"},
    )
    transitions = lagged_df.groupBy(
        F.coalesce("before", F.lit(NO_RATING)).alias("from_rating"),
        F.coalesce("rating", F.lit(NO_RATING)).alias("to_rating"),
    )
    return transitions.agg(
        F.count("*").alias("actions"), F.count_distinct("user_id").alias("users")
    )


def build_daily_book_snapshots(valid_df: DataFrame) -> DataFrame:
    """Return each book's count, sum and average at the end of each UTC day on which it has an action."""
    changes_df = changelog.compute_daily_changes(
        valid_df.withColumn("day", to_utc_date(F.col("ts"))), USER_BOOK_KEY, "points"
    )
    count_delta, sum_delta = compute_count_and_sum_deltas(
        F.col("before"), F.col("after")
    )
    daily_deltas_df = changes_df.groupBy("book_id", "day").agg(
        F.sum(count_delta).alias("count"), F.sum(sum_delta).alias("sum")
    )
    cumulative_window = Window.partitionBy("book_id").orderBy("day")
    totals_df = daily_deltas_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("count", "sum")}
    )
    return changelog.with_average(totals_df)


def find_order_conflicts(valid_df: DataFrame) -> DataFrame:
    """Find user-book pairs whose latest rating differs between arrival order and event-time order."""
    latest_df = valid_df.groupBy(*USER_BOOK_KEY).agg(
        F.max(F.struct("seq", "rating")).alias("arrival"),
        F.max(F.struct("ts", "seq", "rating")).alias("time"),
    )
    latest_cols = [
        F.col(ordering)[field].alias(f"{ordering}_{field}")
        for ordering in ("arrival", "time")
        for field in ("seq", "rating")
    ]
    ratings_match = F.col("arrival.rating").eqNullSafe(F.col("time.rating"))
    return latest_df.filter(~ratings_match).select(*USER_BOOK_KEY, *latest_cols)


def find_key_collisions(valid_df: DataFrame) -> DataFrame:
    """Find distinct user-book pairs that share a record key, and flag those a consumer would overwrite.

    Only pairs with a hyphen in an id can collide, and a key's hyphen count bounds its number of pairs.
    """
    hyphenated_df = valid_df.filter(
        F.col("user_id").contains("-") | F.col("book_id").contains("-")
    )
    pairs_df = hyphenated_df.groupBy(*USER_BOOK_KEY).agg(F.max("seq").alias("last_seq"))
    key_window = Window.partitionBy("record_key")
    keyed_df = pairs_df.withColumn("record_key", record_key()).select(
        *USER_BOOK_KEY,
        "record_key",
        F.count("*").over(key_window).alias("pairs"),
        "last_seq",
        (F.col("last_seq") < F.max("last_seq").over(key_window)).alias("overwritten"),
    )
    return keyed_df.filter(F.col("pairs") > 1)


def compute_count_and_sum_deltas(
    before: Column, after: Column
) -> tuple[Column, Column]:
    """Return the count and sum deltas when a rating's points change from ``before`` to ``after``."""
    count_delta = after.isNotNull().cast("bigint") - before.isNotNull().cast("bigint")
    return count_delta, F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))
