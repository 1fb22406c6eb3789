"""DuckDB SQL for the final outputs of the streaming jobs over rating actions."""

from retally.queries.activity_sql import BOOK_ACTION_COUNTS, WINDOWED_COUNTS
from retally.queries.colours_sql import CURRENT_COLOURS
from retally.queries.datasets_sql import WITH_ACTIONS
from retally.queries.ratings_sql import BOOK_STATISTICS, DISTRIBUTION, USER_STATISTICS

PUBLISHED_STATISTICS = f"""
WITH users AS MATERIALIZED ({USER_STATISTICS}), books AS MATERIALIZED ({BOOK_STATISTICS})
SELECT 'windowed' AS output, label AS record_key, window_start_ms, count AS total,
       NULL::FLOAT AS average
FROM ({WINDOWED_COUNTS})
UNION ALL SELECT 'distribution', rating, 0, count, NULL FROM ({DISTRIBUTION})
UNION ALL SELECT 'user_counts', user_id, 0, count, NULL FROM users
UNION ALL SELECT 'user_sums', user_id, 0, sum, NULL FROM users
UNION ALL SELECT 'user_averages', user_id, 0, NULL, average FROM users
UNION ALL SELECT 'book_counts', book_id, 0, count, NULL FROM books
UNION ALL SELECT 'book_averages', book_id, 0, NULL, average FROM books
"""

PUBLISHED_ACTION_COUNTS = f"""
SELECT *, CAST(count AS VARCHAR) AS record_value FROM ({BOOK_ACTION_COUNTS})
"""

RECORDS_BY_DAY_AND_STATUS = f"""{WITH_ACTIONS}
SELECT day, status, count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq
FROM action_records
GROUP BY day, status
"""

ACTION_AND_DUPLICATE_COUNTS = f"""{WITH_ACTIONS}
SELECT book_id, count(*) AS actions, CAST(sum(copies - 1) AS BIGINT) AS resends
FROM (
    SELECT book_id, count(*) AS copies
    FROM action_records
    WHERE book_id IS NOT NULL
    GROUP BY book_id, ts_us, key, value)
GROUP BY book_id
"""

BOOK_DISPERSION = f"""{WITH_ACTIONS}
SELECT book_id, count(*) FILTER (is_live) AS count,
       coalesce(var_pop(points) FILTER (is_live), 0) AS variance,
       min(points) FILTER (is_live) AS lowest, max(points) FILTER (is_live) AS highest
FROM actions
WHERE status = 'rate'
GROUP BY book_id
"""

LEADERBOARD = f"""{WITH_ACTIONS}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, book_id) AS INTEGER) AS position, book_id,
       count(*) AS count
FROM live
GROUP BY book_id
QUALIFY position <= 100
"""

SESSIONS = f"""{WITH_ACTIONS}, paused AS (
    SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY user_id ORDER BY ts_us, seq) > 1800000000 AS opens
    FROM actions
), numbered AS (
    SELECT *, sum(coalesce(opens::INTEGER, 0))
              OVER (PARTITION BY user_id ORDER BY ts_us, seq ROWS UNBOUNDED PRECEDING) AS number
    FROM paused
)
SELECT user_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS actions,
       count(*) FILTER (status = 'delete') AS deletes, count(DISTINCT book_id) AS books
FROM numbered
GROUP BY user_id, number
"""

USER_PROFILES = f"""
SELECT user_id, colour, count, average
FROM ({USER_STATISTICS}) JOIN ({CURRENT_COLOURS}) ON user_name = user_id
"""
