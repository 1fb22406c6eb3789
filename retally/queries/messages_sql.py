"""DuckDB SQL for the queries over captured broker messages."""

from retally.queries import (
    accounts_sql,
    activity_sql,
    colours_sql,
    datasets,
    ratings_sql,
    words_sql,
)
from retally.streaming import topics

_SEQ = 'row_number() OVER (PARTITION BY topic ORDER BY ts, "partition", "offset", message_id)'

ARCHIVED_MESSAGES = f"""
SELECT topic, {_SEQ} AS seq, "partition", "offset", floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms,
       key AS record_key, value AS record_value
FROM broker_messages
"""

PARTITION_AUDIT = """
WITH marked AS (
    SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS gap,
           count(DISTINCT "partition") OVER (PARTITION BY topic, key) AS homes
    FROM broker_messages
)
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT "offset") AS missing_offsets,
       greatest(max(gap), 0) AS longest_gap, count(*) - count(key) AS null_keys,
       count(DISTINCT key) AS distinct_keys, count(DISTINCT key) FILTER (homes > 1) AS split_keys
FROM marked GROUP BY topic, "partition"
"""

_LOG_CTES = ",\n".join(
    f"{table} AS MATERIALIZED (SELECT {_SEQ} AS seq, ts, key, value FROM broker_messages WHERE topic = '{topic}')"
    for table, topic in {
        datasets.RATING_ACTIONS: topics.RATING_ACTIONS,
        datasets.ACCOUNT_TRANSACTIONS: topics.TRANSACTIONS,
        datasets.COLOUR_LINES: topics.COLOUR_LINES,
        datasets.TEXT_LINES: topics.TEXT_LINES,
    }.items()
)

LAST_BROKER_RECORDS = f"""
WITH {_LOG_CTES},
     users AS MATERIALIZED ({ratings_sql.USER_STATISTICS}),
     books AS MATERIALIZED ({ratings_sql.BOOK_STATISTICS})
SELECT '{topics.WINDOWED_COUNTS}' AS topic, label AS record_key, window_start_ms,
       CAST(count AS VARCHAR) AS record_value
FROM ({activity_sql.WINDOWED_COUNTS})
UNION ALL SELECT '{topics.DISTRIBUTION}', rating, 0, count::VARCHAR FROM ({ratings_sql.DISTRIBUTION})
UNION ALL SELECT '{topics.USER_COUNTS}', user_id, 0, count::VARCHAR FROM users
UNION ALL SELECT '{topics.USER_SUMS}', user_id, 0, sum::VARCHAR FROM users
UNION ALL SELECT '{topics.USER_AVERAGES}', user_id, 0, average::VARCHAR FROM users
UNION ALL SELECT '{topics.BOOK_COUNTS}', book_id, 0, count::VARCHAR FROM books
UNION ALL SELECT '{topics.BOOK_AVERAGES}', book_id, 0, average::VARCHAR FROM books
UNION ALL SELECT '{topics.BOOK_ACTION_COUNTS}', book_id, 0, count::VARCHAR
FROM ({activity_sql.BOOK_ACTION_COUNTS})
UNION ALL SELECT '{topics.ACCOUNT_STATUS}', customer, 0, status_json
FROM ({accounts_sql.PUBLISHED_STATUSES})
UNION ALL SELECT '{topics.COLOUR_COUNTS}', colour, 0, value_hex
FROM ({colours_sql.PUBLISHED_COLOUR_COUNTS})
UNION ALL SELECT '{topics.WORD_COUNTS}', word, 0, value_hex FROM ({words_sql.PUBLISHED_WORD_COUNTS})
"""
