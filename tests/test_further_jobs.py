"""Tests for additional streaming jobs, each run over several input batches with a restart between them."""

import json
import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from retally.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from retally.queries import accounts_sql, rating_streams_sql
from retally.session import default_settings
from retally.sources.logs import BATCH_BYTES_SETTING
from retally.streaming import accounts, activity, ratings, sessions, topics, words
from retally.streaming.rating_aggregates import rating_aggregates_job
from tests import awkward
from tests.runs import CrashingTopics, IncrementalJobRunner
from tests.support import (
    make_action,
    append_file,
    assert_matches_sql,
    create_dataframe,
    make_payment,
    make_record,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("two_partitions")


def get_latest_json_by_key(runner, topic):
    return {key: json.loads(value) for key, value in runner.last(topic).items()}


def test_stale_and_redelivered_actions_are_not_published(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, ratings.current_ratings_job)
    runner.deliver(
        [make_action(5, "ann", "a", None), make_action(2, "ann", "b", 3)],
        [
            make_action(1, "ann", "a", 4),
            make_action(2, "ann", "b", 3),
            make_action(6, "bo", "a", 1),
        ],
        [make_action(7, "ann", "b", None)],
    )
    assert runner.batches(topics.CURRENT_RATINGS) == [
        [('["ann","a"]', None), ('["ann","b"]', "3")],
        [('["bo","a"]', "1")],
        [('["ann","b"]', None)],
    ]
    assert collect_sorted_rows(ratings.read_current_ratings(runner.output)) == [
        ("bo", "a", "1", 6)
    ]


def test_stream_upserts_backfilled_ratings_and_respects_tombstones(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, ratings.user_statistics_job)
    with pytest.raises(ValueError, match="no backfill"):
        runner.job()
    backfill_actions = [
        make_action(1, "ann", "a", 5),
        make_action(4, "bo", "a", None),
        make_action(5, "cy", "a", 2),
    ]
    ratings.backfill_user_statistics(
        create_dataframe(spark, backfill_actions), runner.state
    )
    runner.deliver(
        [make_action(6, "ann", "a", 1)],
        [make_action(3, "bo", "a", 3), make_action(7, "ann", "b", 2)],
    )
    assert get_latest_json_by_key(runner, topics.USER_STATISTICS) == {
        "ann": {"count": 2, "sum": 3, "average": 1.5},
        "bo": {"count": 0, "sum": 0, "average": 0.0},
        "cy": {"count": 1, "sum": 2, "average": 2.0},
    }


def test_min_and_max_exclude_replaced_and_deleted_ratings(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, rating_aggregates_job)
    book_a_actions = [
        make_action(1, "ann", "a", 1),
        make_action(2, "bo", "a", 44),
        make_action(3, "cy", "a", 2),
    ]
    runner.deliver(
        [*book_a_actions, make_action(4, "cy", "b", 3)],
        [
            make_action(5, "bo", "a", 4.5),
            make_action(6, "ann", "a", None),
            make_action(7, "cy", "b", None),
        ],
    )
    assert get_latest_json_by_key(runner, topics.RATING_AGGREGATES) == {
        "a": {"count": 2, "variance": 1.0, "lowest": 2, "highest": 4},
        "b": {"count": 0, "variance": 0.0, "lowest": None, "highest": None},
    }


def test_variance_of_large_ratings_is_exact(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, rating_aggregates_job)
    large_ratings = [10**9, 10**9 + 1, 2**62, 2**62 + 1]
    runner.deliver(
        [
            make_action(seq, seq, seq // 2, rating)
            for seq, rating in enumerate(large_ratings)
        ]
    )
    assert [
        stats["variance"]
        for stats in get_latest_json_by_key(runner, topics.RATING_AGGREGATES).values()
    ] == [0.25, 0.25]


def test_supports_custom_grouping_key_and_aggregates(spark, tmp_path):
    aggregates = {"median": F.percentile("points", 0.5, F.col("ratings"))}
    options = {"by": F.substring("user_id", 1, 1), "aggregates": aggregates}
    runner = IncrementalJobRunner(spark, tmp_path, rating_aggregates_job, **options)
    runner.deliver(
        [
            make_action(1, "ann", "a", 1),
            make_action(2, "al", "a", 1),
            make_action(3, "al", "b", 5),
        ]
    )
    assert get_latest_json_by_key(runner, topics.RATING_AGGREGATES) == {
        "a": {"median": 1.0}
    }


def test_unchanged_book_enters_leaderboard_when_leader_count_drops(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, ratings.leaderboard_job, size=1)
    runner.deliver(
        [
            make_action(1, "ann", "b", 1),
            make_action(2, "bo", "b", 1),
            make_action(3, "bo", "a", 1),
        ]
    )
    assert collect_sorted_rows(ratings.read_leaderboard(runner.output)) == [(1, "b", 2)]
    runner.deliver([make_action(4, "ann", "b", None)])
    assert collect_sorted_rows(ratings.read_leaderboard(runner.output)) == [(1, "a", 1)]
    runner.deliver([make_action(5, "bo", "a", None), make_action(6, "bo", "b", None)])
    assert collect_sorted_rows(ratings.read_leaderboard(runner.output)) == []


def test_leaderboard_update_does_not_scan_long_tail(
    spark, tmp_path, stored_rows_opened
):
    runner = IncrementalJobRunner(spark, tmp_path, ratings.leaderboard_job, size=2)
    top_book_pairs = [
        (user, book)
        for book, num_readers in (("a", 9), ("b", 4), ("c", 3))
        for user in range(num_readers)
    ]
    pairs = [*top_book_pairs, *(("ann", book) for book in range(5000))]
    runner.deliver([make_action(seq, *pair, 1) for seq, pair in enumerate(pairs)])
    runner.deliver([make_action(9000 + user, user, "b", None) for user in range(2)])
    assert collect_sorted_rows(ratings.read_leaderboard(runner.output)) == [
        (1, "a", 9),
        (2, "c", 3),
    ]
    assert 0 < sum(stored_rows_opened) < 20


def test_join_publishes_changes_from_either_side(spark, tmp_path):
    colour_log_dir = tmp_path / "colours"

    def build_job(spark, source, output, state):
        return ratings.user_profiles_job(
            spark, source, str(colour_log_dir), output, state
        )

    runner = IncrementalJobRunner(spark, tmp_path, build_job)
    append_file(colour_log_dir, [make_record(1, "ann,red"), make_record(2, "cy,red")])
    runner.deliver(
        [
            make_action(1, "ann", "a", 4),
            make_action(2, "bo", "a", 1),
            make_action(3, "cy", "a", None),
        ]
    )
    append_file(colour_log_dir, [make_record(3, "ann,blue")])
    runner.job().drain()
    runner.deliver([make_action(4, "ann", "a", None)])
    assert runner.batches(topics.USER_PROFILES) == [
        [("ann", '{"colour":"red","count":1,"average":4.0}')],
        [("ann", '{"colour":"blue","count":1,"average":4.0}')],
        [("ann", '{"colour":"blue","count":0,"average":0.0}')],
    ]


def test_late_actions_update_window_until_state_is_evicted(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, activity.windowed_counts_job)
    start = 10 * DAY_MS
    runner.deliver(
        [
            make_action(1, "a", "a", 4, start),
            make_action(2, "a", "a", 5, start + 23 * HOUR_MS),
        ],
        [make_action(3, "b", "a", 4, start + 1)],
    )
    evicting_job = runner.deliver([make_action(4, "a", "a", 3, start + 25 * HOUR_MS)])
    runner.deliver([make_action(5, "c", "a", 4, start + 2)])
    counts = collect_sorted_rows(
        activity.read_windowed_counts(runner.output), "rating", "count"
    )
    assert counts == [("3", 1), ("4", 2), ("5", 1)]
    progress = evicting_job.queries[0].recentProgress
    assert sum(batch.stateOperators[0].numRowsRemoved for batch in progress) == 1


def test_pre_epoch_windows_are_not_dropped_as_late(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, activity.windowed_counts_job)
    runner.deliver(
        [make_action(1, "a", "a", 4, -9 * DAY_MS)],
        [make_action(2, "b", "a", 4, -9 * DAY_MS)],
    )
    assert collect_sorted_rows(
        activity.read_windowed_counts(runner.output), "count"
    ) == [(2,)]


def test_deduplicates_actions_across_restarts(spark, tmp_path):
    value = '{"book_id":7}'
    runner = IncrementalJobRunner(spark, tmp_path, activity.resend_filter_job)
    runner.deliver(
        [make_record(1, value), make_record(2, value), make_record(3, value, key="")],
        [
            make_record(4, value),
            make_record(5, value, ts_ms=0.001),
            make_record(6, value + " "),
        ],
    )
    assert get_latest_json_by_key(runner, topics.DEDUPLICATED_ACTIONS) == {
        "7": {"actions": 4, "resends": 2}
    }


def test_ingest_writes_exactly_once_when_one_sink_lags(spark, tmp_path, awkward_data):
    log = awkward.rating_actions()
    runner = IncrementalJobRunner(spark, tmp_path, activity.ingest_job)
    runner.deliver(log[:300])
    append_file(runner.input, log[300:600])
    interrupted_job = runner.job()
    interrupted_job.start()
    source_query, landing_query, quarantine_query = interrupted_job.queries
    quarantine_query.stop()
    source_query.processAllAvailable()
    landing_query.processAllAvailable()
    interrupted_job.stop()
    assert sum(batch.numInputRows for batch in source_query.recentProgress) == 300
    runner.deliver(log[600:])

    report_df = activity.build_ingest_report(runner.output)
    assert_matches_sql(
        report_df, rating_streams_sql.RECORDS_BY_DAY_AND_STATUS, awkward_data
    )
    assert (tmp_path / "output" / "actions" / "day=1969-12-31").is_dir()


@pytest.mark.usefixtures("small_groups")
def test_status_feed_recovers_from_crash_after_write(spark, tmp_path, awkward_data):
    log = awkward.account_transactions()
    runner = IncrementalJobRunner(spark, tmp_path, accounts.status_feed_job)
    runner.deliver(log[:150])
    append_file(runner.input, log[150:400])
    with pytest.raises(StreamingQueryException):
        runner.job(CrashingTopics(runner.output, after_writing=True)).drain()
    runner.deliver(log[400:])
    feed_df = runner.output.topic(
        topics.ACCOUNT_FEED, "seq bigint, key string, value string"
    ).read()
    feed_df = feed_df.toDF("seq", "customer", "status_json")
    assert_matches_sql(feed_df, accounts_sql.STATUS_FEED, awkward_data)


def test_status_feed_rejects_out_of_order_batch(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, accounts.status_feed_job)
    runner.deliver([make_payment(3, "ann", 1)], [make_payment(1, "bo", 1)])
    with pytest.raises(
        StreamingQueryException, match="seq 2 of 'ann' arrived after seq 3"
    ):
        runner.deliver([make_payment(2, "ann", 1), make_payment(4, "bo", 1)])
    assert len(runner.batches(topics.ACCOUNT_FEED)) == 2


def test_status_feed_processes_pending_files_in_one_batch(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, accounts.status_feed_job)
    append_file(runner.input, [make_payment(2, "ann", 1)])
    with default_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        runner.deliver([make_payment(1, "ann", 1)])
    assert list(map(len, runner.batches(topics.ACCOUNT_FEED))) == [2]


def test_sessionization_processes_only_affected_rows_even_for_long_sessions(
    spark, tmp_path
):
    runner = IncrementalJobRunner(spark, tmp_path, sessions.sessions_job)
    other_user_actions = [
        make_action(seq, seq, "a", 1, seq * MINUTE_MS) for seq in range(4000)
    ]
    runner.deliver(
        [
            *other_user_actions,
            *(
                make_action(4000 + i, "bot", i, 1, i * 10 * MINUTE_MS)
                for i in range(2000)
            ),
        ]
    )
    job = runner.deliver(
        [
            make_action(9000, 7, "b", 1, 0),
            make_action(9001, "bot", 5, None, 20_000 * MINUTE_MS),
        ]
    )

    batches = [batch for query in job.queries for batch in query.recentProgress]
    assert sum(batch.numInputRows for batch in batches) < 30
    assert (
        sum(state.numRowsUpdated for batch in batches for state in batch.stateOperators)
        < 10
    )
    updated_sessions_df = sessions.read_sessions(runner.output).filter("actions > 1")
    assert collect_sorted_rows(updated_sessions_df) == [
        ("7", 0, 7 * MINUTE_MS, 2, 0, 2),
        ("bot", 0, 20_000 * MINUTE_MS, 2001, 1, 2000),
    ]


def test_session_extends_in_both_directions_across_midnight(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, sessions.sessions_job)
    for seq, offset_minutes in enumerate([10, -10, 35, -35]):
        runner.deliver(
            [make_action(seq, "ann", seq % 3, 1, DAY_MS + offset_minutes * MINUTE_MS)]
        )
    start = DAY_MS - 35 * MINUTE_MS
    end = DAY_MS + 35 * MINUTE_MS
    assert collect_sorted_rows(sessions.read_sessions(runner.output)) == [
        ("ann", start, end, 4, 0, 3)
    ]


def test_late_action_merges_two_sessions(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, sessions.sessions_job)
    runner.deliver(
        [
            make_action(1, "ann", "a", 1, 0),
            make_action(2, "ann", "a", None, HOUR_MS),
            make_action(3, "ann", "a", 1, DAY_MS),
        ],
        [make_action(4, "ann", "b", 1, 30 * MINUTE_MS)],
    )
    assert collect_sorted_rows(sessions.read_sessions(runner.output)) == [
        ("ann", 0, HOUR_MS, 3, 1, 2),
        ("ann", DAY_MS, DAY_MS, 1, 0, 1),
    ]
    session_updates = dict(runner.batches(topics.SESSIONS)[1])
    assert session_updates.keys() == {"0:ann", f"{HOUR_MS}:ann"}
    assert session_updates[f"{HOUR_MS}:ann"] is None


def test_bucketing_bounds_state_keys_and_keeps_pairs_distinct(
    spark, tmp_path, awkward_data
):
    log = awkward.rating_actions()
    runner = IncrementalJobRunner(spark, tmp_path, sessions.sessions_job, buckets=2)
    runner.deliver(log[1::2], log[0::2])
    assert_matches_sql(
        sessions.read_sessions(runner.output), rating_streams_sql.SESSIONS, awkward_data
    )

    _, pairs_query, _ = runner.deliver(
        [make_action(10**9 + i, f"new{i % 20}", i, 1, i) for i in range(500)]
    ).queries
    assert (
        max(
            state.numRowsUpdated
            for batch in pairs_query.recentProgress
            for state in batch.stateOperators
        )
        == 2
    )


def test_sessions_do_not_depend_on_delivery_order(spark, tmp_path, awkward_data):
    log = awkward.rating_actions()
    runner = IncrementalJobRunner(spark, tmp_path, sessions.sessions_job)
    runner.deliver(log[2::3], log[0::3], log[1::3])
    assert_matches_sql(
        sessions.read_sessions(runner.output), rating_streams_sql.SESSIONS, awkward_data
    )


def test_frequent_words_stay_within_error_bound_across_batches(spark, tmp_path):
    rng, min_frequency = random.Random(0), 0.05
    runner = IncrementalJobRunner(
        spark, tmp_path, words.frequent_words_job, share=min_frequency
    )
    exact_counts = Counter()
    for seq in (1, 2, 3):
        common_words = [
            "",
            f"only-in-{seq}",
            *[f"w{int(rng.paretovariate(0.3))}" for _ in range(4)],
        ]
        tokens = [
            rng.choice([*common_words, *[f"rare{i}"] * 4]) for i in range(900)
        ] + ["end"]
        exact_counts.update(tokens)
        runner.deliver([make_record(seq, " ".join(tokens)), make_record(-seq, None)])

    result = collect_sorted_rows(words.read_frequent_words(runner.output))
    assert {total for _, _, total in result} == {exact_counts.total()}
    assert {word for word, _, _ in result} >= {
        w
        for w in exact_counts
        if exact_counts[w] >= min_frequency * exact_counts.total()
    }
    for word, estimate, total in result:
        assert exact_counts[word] >= total * min_frequency / 2
        assert 0 <= exact_counts[word] - estimate <= total * min_frequency / 4
    for summary_path in (tmp_path / "state" / "summary").iterdir():
        assert spark.read.parquet(str(summary_path)).count() <= 4 / min_frequency + 1
