"""Check that every query with an exact result matches its DuckDB reference SQL."""

import pytest

from retally.queries import (
    accounts,
    accounts_sql,
    activity,
    activity_sql,
    colours,
    colours_sql,
    discovery,
    discovery_sql,
    messages,
    messages_sql,
    quality,
    quality_sql,
    rating_history,
    rating_history_sql,
    rating_streams,
    rating_streams_sql,
    ratings,
    ratings_sql,
    words,
    words_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    words.word_count: words_sql.DOCUMENT_WORD_COUNTS,
    words.word_count_coalesced_updates: words_sql.COALESCED_UPDATES,
    words.word_count_job: words_sql.PUBLISHED_WORD_COUNTS,
    colours.colour_updates: colours_sql.VALID_CHOICES,
    colours.current_colours: colours_sql.CURRENT_COLOURS,
    colours.colour_counts: colours_sql.COLOUR_COUNTS,
    colours.colour_counts_changelog: colours_sql.COLOUR_COUNT_HISTORY,
    colours.colour_daily_flows: colours_sql.DAILY_FLOWS,
    colours.favourite_colour_job: colours_sql.PUBLISHED_COLOUR_COUNTS,
    accounts.transactions_decode: accounts_sql.DECODED_TRANSACTIONS,
    accounts.account_balances: accounts_sql.BALANCES,
    accounts.account_balances_changelog: accounts_sql.BALANCE_HISTORY,
    accounts.account_overflow_audit: accounts_sql.OVERFLOW_AUDIT,
    accounts.account_resend_audit: accounts_sql.DUPLICATE_AUDIT,
    accounts.account_daily_statements: accounts_sql.DAILY_STATEMENTS,
    accounts.account_guarded_balances: accounts_sql.BALANCES_WITHOUT_OVERDRAFT,
    accounts.account_balances_merge: accounts_sql.MERGED_BALANCES,
    accounts.account_balance_job: accounts_sql.PUBLISHED_STATUSES,
    accounts.account_status_feed_stream: accounts_sql.STATUS_FEED,
    accounts.transaction_publish_job: accounts_sql.PUBLISHED_SENDS,
    accounts.publish_and_balance_job: accounts_sql.BALANCES_WITH_SENDS,
    ratings.rating_actions_decode: ratings_sql.DECODED_ACTIONS,
    ratings.rating_changelog: ratings_sql.CHANGELOG,
    ratings.current_ratings: ratings_sql.LIVE_RATINGS,
    ratings.rating_distribution: ratings_sql.DISTRIBUTION,
    ratings.user_rating_stats: ratings_sql.USER_STATISTICS,
    ratings.book_rating_stats: ratings_sql.BOOK_STATISTICS,
    ratings.top_rated_books: ratings_sql.TOP_RATED_BOOKS,
    ratings.current_ratings_merge: ratings_sql.LAST_ACTIONS,
    ratings.book_rating_stats_incremental: ratings_sql.BOOKS_CHANGED_ON_LAST_DAY,
    ratings.rating_changelog_compaction: ratings_sql.COMPACTED_CHANGELOG,
    rating_history.rating_retractions: rating_history_sql.RETRACTIONS,
    rating_history.rating_distribution_changelog: rating_history_sql.DISTRIBUTION_HISTORY,
    rating_history.rating_averages_changelog: rating_history_sql.STATISTICS_HISTORY,
    rating_history.rating_versions: rating_history_sql.VERSIONS,
    rating_history.rating_revision_matrix: rating_history_sql.TRANSITION_MATRIX,
    rating_history.book_rating_daily_snapshots: rating_history_sql.DAILY_BOOK_SNAPSHOTS,
    rating_history.rating_order_conflicts: rating_history_sql.ORDER_CONFLICTS,
    rating_history.rating_key_collisions: rating_history_sql.KEY_COLLISIONS,
    activity.book_action_counts: activity_sql.BOOK_ACTION_COUNTS,
    activity.book_action_counts_changelog: activity_sql.BOOK_ACTION_HISTORY,
    activity.book_activity_summary: activity_sql.BOOK_SUMMARY,
    activity.most_read_books_daily: activity_sql.DAILY_TOP_BOOKS,
    activity.rating_counts_windowed: activity_sql.WINDOWED_COUNTS,
    activity.rating_counts_windowed_changelog: activity_sql.WINDOWED_COUNT_HISTORY,
    activity.rating_window_rollup: activity_sql.WINDOW_ROLLUP,
    rating_streams.rating_stats_job: rating_streams_sql.PUBLISHED_STATISTICS,
    rating_streams.most_read_books_job: rating_streams_sql.PUBLISHED_ACTION_COUNTS,
    rating_streams.rating_ingest_stream: rating_streams_sql.RECORDS_BY_DAY_AND_STATUS,
    rating_streams.current_ratings_stream: ratings_sql.LIVE_RATINGS,
    rating_streams.rating_resend_filter_stream: rating_streams_sql.ACTION_AND_DUPLICATE_COUNTS,
    rating_streams.user_stats_bootstrap_stream: ratings_sql.USER_STATISTICS,
    rating_streams.book_rating_spread_stream: rating_streams_sql.BOOK_DISPERSION,
    rating_streams.book_leaderboard_stream: rating_streams_sql.LEADERBOARD,
    rating_streams.rating_sessions_stream: rating_streams_sql.SESSIONS,
    rating_streams.user_ratings_colour_join_stream: rating_streams_sql.USER_PROFILES,
    messages.broker_topic_jobs: messages_sql.LAST_BROKER_RECORDS,
    messages.topic_archive_job: messages_sql.ARCHIVED_MESSAGES,
    messages.topic_partition_audit: messages_sql.PARTITION_AUDIT,
    quality.rejected_records: quality_sql.REJECTED_RECORDS,
    quality.strict_input_gate: quality_sql.AUDIT_RESULTS,
    quality.payload_field_profile: quality_sql.FIELD_PROFILE,
    quality.record_lateness_profile: quality_sql.LATENESS_PROFILE,
    discovery.similar_books: discovery_sql.SIMILAR_BOOKS,
    discovery.reader_book_components: discovery_sql.CONNECTED_COMPONENTS,
    discovery.book_influence_rank: discovery_sql.BOOK_PAGERANK,
    discovery.book_adjusted_averages: discovery_sql.ADJUSTED_AVERAGES,
}

parametrize_all_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_all_queries
def test_matches_sql_on_sample_data(spark, small_data, query):
    assert_matches_sql(query(spark, small_data), SQL_BY_QUERY[query], small_data)


@parametrize_all_queries
@pytest.mark.usefixtures("small_groups", "two_partitions")
def test_matches_sql_on_edge_cases_with_hot_keys_split(spark, awkward_data, query):
    assert_matches_sql(query(spark, awkward_data), SQL_BY_QUERY[query], awkward_data)
