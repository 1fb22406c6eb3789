"""Tests for reports on small synthetic logs, with all expected rows calculated by hand."""

from datetime import date

import pytest

from retally.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from retally.queries import (
    accounts,
    activity,
    colours,
    discovery,
    quality,
    rating_history,
    ratings,
    words,
)
from tests.support import (
    make_action,
    append_file,
    assert_same_rows,
    make_payment,
    make_record,
    collect_sorted_rows,
)

FIRST, SECOND, THIRD, FOURTH = (date(1970, 1, day) for day in (1, 2, 3, 4))

# Ann adds, resubmits and updates a rating. Bo deletes a nonexistent rating, adds one, then deletes it.
REVISED_ACTIONS = [
    make_action(1, "ann", "a", 4),
    make_action(2, "bo", "a", None),
    make_action(3, "bo", "a", 4),
    make_action(4, "ann", "a", 4),
    make_action(5, "ann", "a", 1.5),
    make_action(6, "bo", "a", None),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **logs):
        for name, records in logs.items():
            append_file(tmp_path / f"{name}.parquet", records)
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


def test_late_line_is_counted_in_current_flush_interval(run):
    log = [
        make_record(1, "a A", 29_999),
        make_record(2, None, 30_000),
        make_record(3, "a b", 5),
        make_record(4, "b", 90_000),
    ]
    assert run(words.word_count_coalesced_updates, text_lines=log) == [
        (30_000, "a", 2, 2),
        (60_000, "a", 1, 3),
        (60_000, "b", 1, 1),
        (120_000, "b", 1, 2),
    ]


def test_colour_flows_skip_empty_days_and_prefer_arrival_order_over_event_time(run):
    log = [
        make_record(1, "ann,red", 0),
        make_record(2, "ann,blue", 2 * DAY_MS),
        make_record(3, "bo,green", 2 * DAY_MS),
        make_record(4, "bo,red", 0),
    ]
    assert run(colours.colour_daily_flows, colour_lines=log) == [
        (FIRST, "blue", 0, 0, 0),
        (FIRST, "green", 0, 0, 0),
        (FIRST, "red", 2, 2, 0),
        (THIRD, "blue", 1, 1, 0),
        (THIRD, "green", 0, 0, 0),
        (THIRD, "red", 1, 0, 1),
    ]


def test_duplicate_detection_requires_matching_timestamp(run):
    log = [
        *(make_payment(seq, "ann", 10) for seq in (1, 2, 3)),
        make_payment(4, "ann", 10, ts_ms=1),
        make_payment(5, "bo", 10),
    ]
    assert run(accounts.account_resend_audit, account_transactions=log) == [
        ("ann", 2, 40, 20)
    ]


def test_late_payment_updates_next_statement_opening_balance(run):
    log = [
        make_payment(1, "ann", 10),
        make_payment(2, "ann", -4, ts_ms=2 * DAY_MS),
        make_payment(3, "ann", -3, ts_ms=DAY_MS - 1),
    ]
    assert run(accounts.account_daily_statements, account_transactions=log) == [
        ("ann", FIRST, 2, 0, 10, 3, 7),
        ("ann", THIRD, 1, 7, 0, 4, 3),
    ]


def test_top_rated_breaks_ties_by_count_then_id_and_applies_min_count_after_deletes(
    run,
):
    ratings_by_book = {
        "b": [4] * 10,
        "B": [4.9] * 10,
        "c": [4] * 11,
        "gone": [5] * 10,
        "low": [3, 4] * 5,
    }
    rating_rows = [
        (user, book, value)
        for book, values in ratings_by_book.items()
        for user, value in enumerate(values)
    ]
    log = [
        make_action(seq, *row)
        for seq, row in enumerate([*rating_rows, (0, "gone", None)])
    ]
    assert run(ratings.top_rated_books, rating_actions=log) == [
        (1, "c", 11, 4.0),
        (2, "B", 10, 4.0),
        (3, "b", 10, 4.0),
        (4, "low", 10, 3.5),
    ]


def test_changelog_emits_averages_after_each_change(run):
    assert run(
        rating_history.rating_averages_changelog, rating_actions=REVISED_ACTIONS
    ) == [
        (1, "ann", "a", 1, 4, 4.0, 1, 4, 4.0),
        (3, "bo", "a", 1, 4, 4.0, 2, 8, 4.0),
        (4, "ann", "a", 1, 4, 4.0, 2, 8, 4.0),
        (5, "ann", "a", 1, 1, 1.0, 2, 5, 2.5),
        (6, "bo", "a", 0, 0, 0.0, 1, 1, 1.0),
    ]


def test_distribution_changelog_emits_retraction_before_addition(run):
    assert run(
        rating_history.rating_distribution_changelog, rating_actions=REVISED_ACTIONS
    ) == [
        (1, 1, "4", 1),
        (3, 1, "4", 2),
        (4, -1, "4", 1),
        (4, 1, "4", 2),
        (5, -1, "4", 1),
        (5, 1, "1.5", 1),
        (6, -1, "4", 0),
    ]


def test_revision_matrix_counts_actions_and_distinct_users(run):
    assert run(
        rating_history.rating_revision_matrix,
        rating_actions=[*REVISED_ACTIONS, make_action(7, "bo", "a", 4)],
    ) == [
        ("4", "1.5", 1, 1),
        ("4", "4", 1, 1),
        ("4", "none", 1, 1),
        ("none", "4", 3, 2),
        ("none", "none", 1, 1),
    ]


def test_snapshots_use_latest_arrival_and_keep_books_with_all_ratings_deleted(run):
    log = [
        make_action(1, "ann", "a", 5, DAY_MS),
        make_action(2, "ann", "a", 2, 0),
        make_action(3, "bo", "a", 3, DAY_MS),
        make_action(4, "bo", "a", None, 3 * DAY_MS),
        make_action(5, "ann", "a", None, 3 * DAY_MS),
    ]
    assert run(rating_history.book_rating_daily_snapshots, rating_actions=log) == [
        ("a", FIRST, 1, 2, 2.0),
        ("a", SECOND, 2, 5, 2.5),
        ("a", FOURTH, 0, 0, 0.0),
    ]


def test_order_conflicts_require_different_values_and_break_ties_by_arrival_order(run):
    log = [
        *(
            make_action(1, "revived", "a", None, 9),
            make_action(2, "revived", "a", 4, 1),
        ),
        *(make_action(3, "tied", "a", 1, 9), make_action(4, "tied", "a", 2, 9)),
        *(
            make_action(5, "deleted", "a", None, 9),
            make_action(6, "deleted", "a", None, 1),
        ),
        *(
            make_action(7, "respelled", "a", 4, 9),
            make_action(8, "respelled", "a", 4.0, 1),
        ),
    ]
    assert run(rating_history.rating_order_conflicts, rating_actions=log) == [
        ("respelled", "a", 8, "4.0", 7, "4"),
        ("revived", "a", 2, "4", 1, None),
    ]


def test_delete_overwrites_other_pair_on_key_collision(run):
    log = [
        make_action(1, "1", "2-3", 5),
        make_action(2, "1-2", "3", 4),
        make_action(3, "1", "2-3", None),
        make_action(4, "1", "2", 1),
    ]
    assert run(rating_history.rating_key_collisions, rating_actions=log) == [
        ("1", "2-3", "1-2-3", 2, 3, False),
        ("1-2", "3", "1-2-3", 2, 2, True),
    ]


def test_action_counts_follow_arrival_order_and_require_only_book_id(run):
    log = [
        make_record(9, '{"book_id":7}', 0),
        make_action(2, "ann", "7", None, 5),
        make_record(3, "{"),
        make_action(4, "ann", "07", "x"),
    ]
    assert run(activity.book_action_counts_changelog, rating_actions=log) == [
        (2, "7", 1),
        (4, "07", 1),
        (9, "7", 2),
    ]


def test_tied_books_share_rank_and_next_rank_is_skipped(run):
    other_actions = [
        make_action(7, "cy", "b", 2),
        make_action(8, "cy", "b", None),
        make_action(9, "cy", "c", 2),
        make_action(10, "di", "c", 5),
    ]
    assert run(
        activity.book_activity_summary,
        rating_actions=[
            *REVISED_ACTIONS,
            *other_actions,
            make_record(11, '{"book_id":"d"}'),
        ],
    ) == [
        ("a", 6, 1, 1.0, 1),
        ("b", 2, 0, 0.0, 2),
        ("c", 2, 2, 3.5, 2),
        ("d", 1, 0, 0.0, 4),
    ]


def test_previous_rank_can_be_outside_top_n_and_is_null_after_empty_day(run):
    book_days = [
        *((book, 0) for book in "abcdefghijkl"),
        ("l", 1),
        ("l", 1),
        ("a", 1),
        ("z", 1),
        ("l", 3),
    ]
    log = [
        make_action(seq, "ann", book, 1, day * DAY_MS)
        for seq, (book, day) in enumerate(book_days)
    ]
    assert run(activity.most_read_books_daily, rating_actions=log) == [
        *((FIRST, rank, book, 1, 0, None) for rank, book in enumerate("abcdefghij", 1)),
        (SECOND, 1, "l", 2, 1, 12),
        (SECOND, 2, "a", 1, 1, 1),
        (SECOND, 3, "z", 1, 0, None),
        (FOURTH, 1, "l", 1, 0, None),
    ]


def test_windows_are_end_exclusive_and_count_deletes_in_zero_bucket(run):
    log = [
        make_action(1, "ann", "a", 0, 0),
        make_action(2, "ann", "a", 4, HOUR_MS),
        make_action(3, "ann", "a", None, 5 * MINUTE_MS - 1),
        make_action(4, "ann", "a", 4, 5 * MINUTE_MS),
    ]
    assert run(activity.rating_window_rollup, rating_actions=log) == [
        (300, 0, "0", 2, 1.0),
        (300, 300_000, "4", 1, 1.0),
        (300, 3_600_000, "4", 1, 1.0),
        (3600, 0, "0", 2, 2 / 3),
        (3600, 0, "4", 1, 1 / 3),
        (3600, 3_600_000, "4", 1, 1.0),
        (86400, 0, "0", 2, 0.5),
        (86400, 0, "4", 2, 0.5),
    ]


def test_lateness_bucket_boundaries(run):
    delays = [0, 0, 29_999, 30_000, HOUR_MS, DAY_MS - 1, DAY_MS]
    delayed_records = [
        make_record(seq, None, DAY_MS - delay) for seq, delay in enumerate(delays)
    ]
    logs = {
        "text_lines": delayed_records,
        "colour_lines": [make_record(9, None, 0)],
        "rating_actions": [],
        "account_transactions": [],
    }
    assert run(quality.record_lateness_profile, **logs) == [
        ("colour_lines", "in_order", 1, 0),
        ("text_lines", "in_order", 2, 0),
        ("text_lines", "overdue", 1, DAY_MS),
        ("text_lines", "under_1h", 1, 30_000),
        ("text_lines", "under_24h", 2, DAY_MS - 1),
        ("text_lines", "under_30s", 1, 29_999),
    ]


def test_single_rating_yields_equal_book_and_user_biases(run):
    # The global mean is 3. Book bias b and user bias u converge to b = (2 - u) / 6 and u = (2 - b) / 6.
    log = [
        make_action(1, "ann", "a", 5.9),
        make_action(2, "bo", "b", 1),
        make_action(3, "bo", "c", 5),
        make_action(4, "bo", "c", None),
    ]
    adjusted_averages = run(discovery.book_adjusted_averages, rating_actions=log)
    assert_same_rows(adjusted_averages, [("a", 1, 3 + 2 / 7), ("b", 1, 3 - 2 / 7)])
