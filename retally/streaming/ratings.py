"""Streaming jobs that track live ratings as actions insert, update and delete them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retally.functions.numbers import safe_divide
from retally.operators.changelog import with_average
from retally.operators.ranking import top_n
from retally.plans import colours, maintenance, ratings
from retally.plans.ratings import USER_BOOK_KEY
from retally.sources.commits import format_batch_name
from retally.sources.tables import Bucketing, KeyedTable
from retally.sources.topics import FolderTopics
from retally.streaming import topics
from retally.streaming.activity import build_windowed_count_records
from retally.streaming.job import Job
from retally.streaming.locations import Output, Source, open_source
from retally.streaming.records import (
    union_streams,
    read_json_topic,
    to_json_records,
    to_topic_records,
    union_with_rejects,
)
from retally.streaming.retractions import (
    add_running_totals_step,
    live_count,
    live_sum,
    add_retraction_step,
)

STATISTICS = (
    ("rating", "count", topics.DISTRIBUTION),
    ("user_id", "count", topics.USER_COUNTS),
    ("user_id", "sum", topics.USER_SUMS),
    ("user_id", "average", topics.USER_AVERAGES),
    ("book_id", "count", topics.BOOK_COUNTS),
    ("book_id", "average", topics.BOOK_AVERAGES),
)
"""The grouping column, metric and output topic of each statistic over the live ratings."""

_BACKFILL_COMMIT_NAME = "backfill"


def rating_stats_job(
    spark: SparkSession,
    source: Source,
    output: Output,
    state: str,
    strict: bool = False,
    retention_ms: int | None = None,
) -> Job:
    """Publish the rating changelog, windowed counts, and statistics of the live ratings, as text.

    Each payload is decoded once, and all three groupings share one copy of the live ratings. A
    statistic is published only when it changes. Windows accept late actions indefinitely unless
    ``retention_ms`` is set.
    """
    job = Job(spark, output, state)
    decoded = ratings.decode_actions(
        open_source(spark, source, in_order=retention_ms is not None)
    )
    staged = job.stage(
        "actions",
        decoded,
        keep=_build_typed_changelog,
        publish=_build_changelog_and_rejects,
        strict=strict,
    )
    job.publish("windows", build_windowed_count_records(staged, retention_ms))
    changes = add_retraction_step(
        job, "live-ratings", staged.drop("ts"), USER_BOOK_KEY, "points"
    )

    def publish_statistics(changed_totals: DataFrame, batch_id: int) -> None:
        job.output.publish(_build_statistics_records(changed_totals), batch_id)

    groupings = dict.fromkeys(grouping for grouping, _, _ in STATISTICS)
    group_keys = [
        F.struct(F.lit(name).alias("grouping"), F.col(name).alias("key"))
        for name in groupings
    ]
    exploded_changes = changes.select(
        F.inline(F.array(*group_keys)), "points", "weight"
    )
    measures = {"count": F.lit(1), "sum": F.col("points")}
    add_running_totals_step(
        job,
        "statistics",
        exploded_changes,
        ["grouping", "key"],
        measures,
        publish_statistics,
    )
    return job


def _build_typed_changelog(decoded: DataFrame) -> DataFrame:
    return ratings.actions(decoded).drop("value")


def _build_changelog_and_rejects(decoded: DataFrame) -> DataFrame:
    key = ratings.record_key()
    value = ratings.record_value()
    valid_actions = ratings.actions(decoded)
    changelog = to_topic_records(
        valid_actions, topics.RATING_CHANGELOG, key, value, "seq", "ts", *USER_BOOK_KEY
    )
    return union_with_rejects(changelog, decoded, topics.RATING_REJECTS)


def _build_statistics_records(changed_totals: DataFrame) -> DataFrame:
    def compute_metric(totals: Column, metric: str) -> Column:
        value = (
            safe_divide(totals["sum"], totals["count"])
            if metric == "average"
            else totals[metric]
        )
        return F.when(totals.isNotNull(), value)

    def build_record(grouping: str, metric: str, topic: str) -> Column:
        before = compute_metric(F.col("before"), metric)
        after = compute_metric(F.col("after"), metric)
        should_publish = (F.col("grouping") == grouping) & ~before.eqNullSafe(after)
        return F.struct(
            F.when(should_publish, topic).alias("topic"),
            "key",
            after.cast("string").alias("value"),
        )

    records = F.array(*[build_record(*statistic) for statistic in STATISTICS])
    return changed_totals.select(F.inline(records)).filter(F.col("topic").isNotNull())


def current_ratings_job(
    spark: SparkSession, source: Source, output: Output, state: str
) -> Job:
    """Publish the new rating, or a tombstone, for each user-book pair that a batch changes.

    Actions may be duplicated or arrive out of order. Keys are JSON arrays of user and book.
    """
    job = Job(spark, output, state)
    # Break ties on seq in favour of the earliest delivery, so a redelivered action emits no update.
    arrival_priority = -F.unix_micros(F.current_timestamp())
    actions = _stream_valid_actions(spark, source).withColumn(
        "earliness", arrival_priority
    )
    latest_actions = actions.groupBy(*USER_BOOK_KEY).agg(
        F.max(F.struct("seq", "earliness", "rating")).alias("last")
    )
    updates = latest_actions.filter(F.col("last.earliness") == arrival_priority).select(
        *USER_BOOK_KEY, "last.*"
    )
    key = F.to_json(F.array(*USER_BOOK_KEY))
    records = to_topic_records(
        updates, topics.CURRENT_RATINGS, key, "rating", *USER_BOOK_KEY, "seq"
    )
    job.publish("current-ratings", records)
    return job


def read_current_ratings(output: FolderTopics) -> DataFrame:
    """Read the live ratings from the output of :func:`current_ratings_job`."""
    schema = "user_id string, book_id string, value string, seq bigint"
    records = output.last_records(topics.CURRENT_RATINGS, schema, USER_BOOK_KEY)
    return records.withColumnRenamed("value", "rating")


def backfill_user_statistics(archive: DataFrame, state: str) -> None:
    """Write the initial state for :func:`user_statistics_job` from a batch of log records."""
    ratings_table, totals_table = _open_backfill_tables(archive.sparkSession, state)
    valid_actions = ratings.actions(ratings.decode_actions(archive))
    maintenance.merge_ratings(ratings_table, valid_actions, _BACKFILL_COMMIT_NAME)
    maintenance.merge_statistics(totals_table, ratings_table, _BACKFILL_COMMIT_NAME)


def user_statistics_job(
    spark: SparkSession, source: Source, output: Output, state: str
) -> Job:
    """Publish each user's count, sum and average as JSON, continuing from a backfill in ``state``.

    The first batch loads the backfill tables into the job's state; the archive is never read again.
    """
    job = Job(spark, output, state)
    ratings_table, totals_table = _open_backfill_tables(spark, state)
    if not totals_table.has(_BACKFILL_COMMIT_NAME):
        raise ValueError(
            f"{state} holds no backfill; run backfill_user_statistics first"
        )
    changes = add_point_change_steps(
        job, source, initial=ratings_table.stream_of(_BACKFILL_COMMIT_NAME)
    )
    deltas = changes.select(
        "user_id",
        F.col("weight").alias("count"),
        (F.col("weight") * F.col("points")).alias("sum"),
    )
    initial_totals = totals_table.stream_of(_BACKFILL_COMMIT_NAME).select(
        deltas.columns
    )
    grouped_by_user = union_streams(deltas, initial_totals).groupBy("user_id")
    totals = with_average(
        grouped_by_user.agg(F.sum("count").alias("count"), F.sum("sum").alias("sum"))
    )
    job.publish(
        "statistics", to_json_records(totals, topics.USER_STATISTICS, "user_id")
    )
    return job


def _open_backfill_tables(
    spark: SparkSession, state: str
) -> tuple[KeyedTable, KeyedTable]:
    return (
        maintenance.open_ratings_table(spark, f"{state}/backfill/ratings"),
        maintenance.open_statistics_table(spark, f"{state}/backfill/users", "user_id"),
    )


def leaderboard_job(
    spark: SparkSession, source: Source, output: Output, state: str, size: int = 100
) -> Job:
    """Publish the books with the most live ratings as a single record, replaced by each batch.

    A book can move up when other counts decrease, so all counts are stored, bucketed by power of two.
    Each batch upserts the changed counts and scans buckets in descending order until it has ``size`` books.
    """
    job = Job(spark, output, state)
    schema = "band int, book_id string, count bigint"
    bucketing = Bucketing("power_of_two", F.col("band"))
    counts_table = KeyedTable(
        spark, (job.state / "standings").path, schema, ["band", "book_id"], bucketing
    )

    def update_leaderboard(changed_totals: DataFrame, batch_id: int) -> None:
        band_updates = job.store(_compute_band_updates(changed_totals))
        if band_updates.isEmpty():
            return
        counts_table.upsert(band_updates, format_batch_name(batch_id))
        top_books = top_n(
            _read_top_bands(counts_table, size),
            [F.desc("count"), F.asc("book_id")],
            size,
        )
        entries = F.sort_array(F.collect_list(F.struct("position", "book_id", "count")))
        leaderboard = top_books.agg(F.lit("top").alias("list"), entries.alias("books"))
        job.output.publish(
            to_json_records(leaderboard, topics.LEADERBOARD, "list"), batch_id
        )
        counts_table.discard_superseded()

    changes = add_point_change_steps(job, source)
    add_running_totals_step(
        job,
        "leaderboard",
        changes,
        ["book_id"],
        {"count": F.lit(1)},
        update_leaderboard,
    )
    return job


def _compute_band_updates(changed_totals: DataFrame) -> DataFrame:
    """Return each book's count in its new band, plus a null-count tombstone in its old band if it moved."""
    old_band, new_band = (
        F.floor(F.log2(F.col(totals)["count"])) for totals in ("before", "after")
    )
    upsert = F.struct(new_band.alias("band"), "after.count")
    tombstone = F.struct(
        F.nullif(old_band, new_band).alias("band"), F.lit(None).alias("count")
    )
    return changed_totals.select(
        "book_id", F.inline(F.array(upsert, tombstone))
    ).filter(F.isnotnull("band"))


def _read_top_bands(counts_table: KeyedTable, size: int) -> DataFrame:
    bands, book_count = [], 0
    for band in reversed(counts_table.buckets()):
        if book_count >= size:
            break
        bands.append(band)
        book_count += counts_table.read(buckets=[band]).dropna().count()
    return counts_table.read(buckets=bands).dropna()


def read_leaderboard(output: FolderTopics) -> DataFrame:
    """Read the latest leaderboard published by :func:`leaderboard_job`, with one row per book."""
    value_schema = "books array<struct<position int, book_id string, count bigint>>"
    return read_json_topic(output, topics.LEADERBOARD, "list", value_schema).select(
        F.inline("books")
    )


def user_profiles_job(
    spark: SparkSession,
    rating_source: Source,
    colour_source: Source,
    output: Output,
    state: str,
) -> Job:
    """Publish the inner join of users' rating statistics and colours whenever either side changes.

    Spark cannot join two updating tables in a stream. Since both are keyed by user, the join is
    implemented as a single aggregation over the union of their changes.
    """
    job = Job(spark, output, state)
    valid_choices = colours.choices(
        colours.decode_lines(open_source(spark, colour_source))
    )
    choice = F.struct("seq", "colour").alias("choice")
    staged_choices = job.stage(
        "choices", valid_choices.select(F.col("user_name").alias("user_id"), choice)
    )
    changes = union_streams(add_point_change_steps(job, rating_source), staged_choices)
    user_totals = _aggregate_totals(
        changes, "user_id", colour=F.max("choice")["colour"]
    )
    profiles = user_totals.dropna(subset=["colour", "count"]).select(
        "user_id", "colour", "count", "average"
    )
    job.publish("profiles", to_json_records(profiles, topics.USER_PROFILES, "user_id"))
    return job


def add_point_change_steps(
    job: Job, source: Source, initial: DataFrame | None = None
) -> DataFrame:
    """Add the steps that convert raw actions into signed changes to each user-book pair's ``points``."""
    staged = job.stage(
        "actions",
        _stream_valid_actions(job.spark, source).select(
            "seq", *USER_BOOK_KEY, "points"
        ),
    )
    return add_retraction_step(
        job, "live-ratings", staged, USER_BOOK_KEY, "points", initial
    )


def _stream_valid_actions(spark: SparkSession, source: Source) -> DataFrame:
    return ratings.actions(ratings.decode_actions(open_source(spark, source)))


def _aggregate_totals(
    changes: DataFrame, *group_keys: str, **extra_aggregates: Column
) -> DataFrame:
    aggregates = {
        "count": live_count(),
        "sum": live_sum(F.col("points")),
        **extra_aggregates,
    }
    totals = changes.groupBy(*group_keys).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return with_average(totals)
