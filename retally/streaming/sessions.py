"""Sessionize user rating actions, with correct results for arbitrarily late data.

Spark's session windows either need a watermark, which drops late rows, or rewrite all sessions in
every batch. They also collect each user's actions in a single task. This module instead divides
time into *slots* as long as the session gap. All of a user's actions in one slot belong to the same
session, so only slots and existing sessions need to be sorted per user.

Distinct book counts are not additive when sessions merge, but first visits are: a user's visit to a
book is the first in its session if the ``previous`` visit precedes that session. Visits are
therefore counted in *cells*, partial aggregates keyed by slot and previous slot. The first stage
stores the slots of each (user, book) pair and converts new visits into cell deltas. The second
stores each user's cells, one per pair of sessions. Both use the state store, so the cost of a batch
depends only on the state of its own keys, and historical actions are never reread.

There are nearly as many (user, book) pairs as actions, and state store overhead is mostly per key.
Pairs are therefore hashed into *buckets*, with one state key per bucket. Hashing the whole pair
prevents a hot user from skewing a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retally.functions.clock import MINUTE_MS, floor_to_multiple
from retally.plans import ratings
from retally.plans.ratings import USER_BOOK_KEY
from retally.scratch import materialize
from retally.sources.topics import FolderTopics
from retally.streaming import topics
from retally.streaming.job import Job
from retally.streaming.locations import Output, Source, open_source
from retally.streaming.memory import KeyedState
from retally.streaming.records import union_streams, to_topic_records

SESSION_GAP_MS = 30 * MINUTE_MS
NUM_BUCKETS = 1 << 20

_VISIT_SCHEMA = "user_id string, book_id string, slot bigint"
_CELL_FIELDS = ("slot", "previous", "start_us", "end_us", "actions", "deletes", "books")
_CELL_SCHEMA = ", ".join(f"{name} bigint" for name in _CELL_FIELDS)
_SESSION_SCHEMA = "user_id string, start_ms bigint, end_ms bigint, actions bigint, deletes bigint, books bigint"


def sessions_job(
    spark: SparkSession,
    source: Source,
    output: Output,
    state: str,
    gap_ms: int = SESSION_GAP_MS,
    buckets: int = NUM_BUCKETS,
) -> Job:
    """Publish new and updated sessions as JSON, and a tombstone for each session merged into another.

    More than ``gap_ms`` of inactivity starts a new session. Keys are ``<start_ms>:<user_id>``.
    ``buckets`` does not affect the results; allow one bucket per few hundred expected (user, book)
    pairs. Neither ``buckets`` nor ``gap_ms`` may change while the same ``state`` is in use.
    """
    job = Job(spark, output, state)
    gap_us = gap_ms * 1000
    user_state = KeyedState(
        job,
        "users",
        f"user_id string, cells array<struct<{_CELL_SCHEMA}>>",
        ["user_id"],
    )

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        batch = job.store(batch)
        cell_deltas = batch.filter(F.isnull("cells")).drop("cells")
        if cell_deltas.isEmpty():
            return
        existing_state = batch.filter(F.isnotnull("cells")).join(
            cell_deltas.select("user_id").distinct(), "user_id"
        )
        cells = union_streams(
            cell_deltas,
            existing_state.select(
                "user_id", F.inline("cells"), F.lit(True).alias("is_known")
            ),
        )
        session_bounds = materialize(_spans(cells, gap_us))
        merged_cells = materialize(
            _with_session_book_count(
                _assign_cells_to_sessions(cells, session_bounds, gap_us)
            )
        )
        job.output.publish(
            _build_session_records(merged_cells, session_bounds.filter("is_changed")),
            batch_id,
        )
        user_state.remember(
            merged_cells.groupBy("user_id").agg(
                F.collect_list(F.struct(*_CELL_FIELDS)).alias("cells")
            ),
            batch_id,
        )

    job.each_batch(
        "sessions",
        user_state.beside(_add_cell_change_steps(job, source, gap_us, buckets)),
        update_sessions,
    )
    return job


def read_sessions(output: FolderTopics) -> DataFrame:
    """Return the current sessions from the records published by :func:`sessions_job`."""
    session = F.from_json("value", _SESSION_SCHEMA).alias("session")
    return output.last_records(topics.SESSIONS).select(session).select("session.*")


def _add_cell_change_steps(
    job: Job, source: Source, gap_us: int, buckets: int
) -> DataFrame:
    """Register the steps that convert raw actions into a stream of per-user cell deltas."""
    bucket_state = KeyedState(
        job,
        "pairs",
        f"bucket bigint, visits array<struct<{_VISIT_SCHEMA}>>",
        ["bucket"],
    )

    def emit_cell_deltas(batch: DataFrame, batch_id: int) -> None:
        batch = job.store(batch).withColumn(
            "slot", floor_to_multiple(F.col("time_us"), gap_us)
        )
        is_action = F.isnull("visits")
        if batch.filter(is_action).isEmpty():
            return
        updated_buckets = materialize(_get_updated_buckets(batch, is_action))
        actions = batch.filter(is_action).withColumns(
            {
                "start_us": F.col("time_us"),
                "end_us": F.col("time_us"),
                "actions": F.lit(1),
            }
        )
        cell_deltas = _aggregate_cells(
            union_streams(
                actions,
                _build_visit_link_cells(updated_buckets, "before", -1),
                _build_visit_link_cells(updated_buckets, "visits", 1),
            ),
            "slot",
            "previous",
        )
        job.pass_on(
            "cells",
            cell_deltas.filter(F.isnotnull("actions") | (F.col("books") != 0)),
            batch_id,
        )
        bucket_state.remember(updated_buckets, batch_id)

    valid_actions = ratings.actions(
        ratings.decode_actions(open_source(job.spark, source))
    ).select(
        *USER_BOOK_KEY,
        F.pmod(F.xxhash64(*USER_BOOK_KEY), F.lit(buckets)).alias("bucket"),
        F.unix_micros("ts").alias("time_us"),
        F.isnull("points").cast("int").alias("deletes"),
    )
    job.each_batch(
        "cells",
        bucket_state.beside(job.stage("visits", valid_actions)),
        emit_cell_deltas,
    )
    return job.follow("cells", StructType.fromDDL(f"user_id string, {_CELL_SCHEMA}"))


def _get_updated_buckets(batch: DataFrame, is_action: Column) -> DataFrame:
    """Return the buckets with new visits, with their sorted ``visits`` and their prior visits in ``before``."""
    existing_visits = F.flatten(F.collect_list("visits"))
    all_visits = F.sort_array(
        F.concat(
            existing_visits,
            F.collect_set(F.when(is_action, F.struct(*USER_BOOK_KEY, "slot"))),
        )
    )
    visits_by_bucket = batch.groupBy("bucket").agg(
        existing_visits.alias("before"), all_visits.alias("both")
    )
    # Deduplicate adjacent elements of the sorted array, because array_union is quadratic on structs.
    distinct_visits = F.filter(
        "both", lambda visit, i: ~visit.eqNullSafe(F.get("both", i - 1))
    )
    return visits_by_bucket.select(
        "bucket", "before", distinct_visits.alias("visits")
    ).filter(F.size("visits") > F.size("before"))


def _build_visit_link_cells(
    buckets: DataFrame, visits_col: str, sign: int
) -> DataFrame:
    """Return one cell per visit in the sorted array ``visits_col``, with ``books`` set to ``sign``."""
    adjacent_visits = buckets.select(
        F.inline(F.arrays_zip(visits_col, F.array_prepend(visits_col, None)))
    ).toDF("this", "last")
    is_same_pair = (F.col("this.user_id") == F.col("last.user_id")) & (
        F.col("this.book_id") == F.col("last.book_id")
    )
    previous_slot = F.when(is_same_pair, F.col("last.slot")).alias("previous")
    books_delta = F.lit(sign).alias("books")
    return adjacent_visits.filter(F.isnotnull("this")).select(
        "this.user_id", "this.slot", previous_slot, books_delta
    )


def _time_range_aggregates() -> tuple[Column, Column]:
    return F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us")


def _aggregate_cells(cells: DataFrame, *group_cols: Column | str) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("actions", "deletes", "books")]
    return cells.groupBy("user_id", *group_cols).agg(*_time_range_aggregates(), *totals)


def _spans(cells: DataFrame, gap_us: int) -> DataFrame:
    """Return each session's first ``slot``, end time, ``is_changed`` flag and superseded start times (``absorbed``)."""
    action_cells = cells.filter(F.isnotnull("actions"))
    user_window = Window.partitionBy("user_id").orderBy("start_us")
    previous_max_end = F.max("end_us").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = action_cells.withColumn(
        "after_pause", F.col("start_us") - previous_max_end > gap_us
    )
    with_session_number = with_gap_flag.withColumn(
        "number", F.count_if("after_pause").over(user_window)
    )
    existing_starts = F.collect_list(
        F.when(F.col("is_known"), _micros_to_millis("start_us"))
    )
    return with_session_number.groupBy("user_id", "number").agg(
        F.min("slot").alias("slot"),
        F.max("end_us").alias("end_us"),
        F.bool_or(F.isnull("is_known")).alias("is_changed"),
        F.array_remove(existing_starts, _micros_to_millis(F.min("start_us"))).alias(
            "absorbed"
        ),
    )


def _assign_cells_to_sessions(
    cells: DataFrame, session_bounds: DataFrame, gap_us: int
) -> DataFrame:
    """Map each cell's ``slot`` and ``previous`` to their session starts, dropping same-session revisits."""
    slot_lookup = session_bounds.select(
        "user_id",
        "slot",
        "is_changed",
        F.explode(F.sequence("slot", "end_us", F.lit(gap_us))),
    )

    def map_to_session_start(df: DataFrame, slot_col: str) -> DataFrame:
        joined = df.join(
            slot_lookup.toDF("user_id", "start", "is_changed", slot_col),
            ["user_id", slot_col],
            "left",
        )
        return joined.withColumn(slot_col, F.col("start")).drop("start")

    revisits = map_to_session_start(
        cells.filter(F.isnotnull("previous")), "previous"
    ).drop("is_changed")
    cells = map_to_session_start(
        union_streams(cells.filter(F.isnull("previous")), revisits), "slot"
    )
    return _aggregate_cells(
        cells.filter(~F.col("slot").eqNullSafe(F.col("previous"))),
        "slot",
        "previous",
        "is_changed",
    )


def _with_session_book_count(cells: DataFrame) -> DataFrame:
    session_window = (
        Window.partitionBy("user_id")
        .orderBy("slot")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    return cells.withColumn("session_books", F.sum("books").over(session_window))


def _build_session_records(cells: DataFrame, changed_sessions: DataFrame) -> DataFrame:
    upserts = cells.filter(F.col("is_changed") & F.isnull("previous")).withColumn(
        "books", F.col("session_books")
    )
    tombstones = changed_sessions.select(
        "user_id", F.explode("absorbed").alias("start_ms")
    )
    sessions = union_streams(
        upserts.withColumn("start_ms", _micros_to_millis("start_us")), tombstones
    )
    session = F.struct(
        "user_id",
        "start_ms",
        _micros_to_millis("end_us").alias("end_ms"),
        "actions",
        "deletes",
        "books",
    )
    value = F.when(F.col("actions").isNotNull(), F.to_json(session))
    return to_topic_records(
        sessions, topics.SESSIONS, F.concat_ws(":", "start_ms", "user_id"), value
    )


def _micros_to_millis(microseconds: Column | str) -> Column:
    return F.unix_millis(F.timestamp_micros(microseconds))
