"""DuckDB SQL for the rating history queries."""

from retally.queries.datasets_sql import WITH_ACTIONS, average_sql

RETRACTIONS = f"""{WITH_ACTIONS}
SELECT seq, 1 AS weight, user_id, book_id, rating FROM actions WHERE rating IS NOT NULL
UNION ALL
SELECT seq, -1, user_id, book_id, previous_rating FROM actions WHERE previous_rating IS NOT NULL
"""

DISTRIBUTION_HISTORY = f"""
SELECT seq, weight, rating,
       CAST(sum(weight) OVER (PARTITION BY rating ORDER BY seq, weight) AS BIGINT) AS count
FROM ({RETRACTIONS})
"""

STATISTICS_HISTORY = f"""{WITH_ACTIONS}, changes AS (
    SELECT seq, user_id, book_id,
           (points IS NOT NULL)::INTEGER - (previous_points IS NOT NULL)::INTEGER AS ratings,
           coalesce(points, 0) - coalesce(previous_points, 0) AS gain
    FROM actions
    WHERE points IS NOT NULL OR previous_points IS NOT NULL
)
SELECT seq, user_id, book_id,
       CAST(sum(ratings) OVER by_user AS BIGINT) AS user_count,
       CAST(sum(gain) OVER by_user AS BIGINT) AS user_sum,
       {average_sql("user_sum", "user_count")} AS user_average,
       CAST(sum(ratings) OVER by_book AS BIGINT) AS book_count,
       CAST(sum(gain) OVER by_book AS BIGINT) AS book_sum,
       {average_sql("book_sum", "book_count")} AS book_average
FROM changes
WINDOW by_user AS (PARTITION BY user_id ORDER BY seq), by_book AS (PARTITION BY book_id ORDER BY seq)
"""

VERSIONS = f"""{WITH_ACTIONS}
SELECT seq AS from_seq, user_id, book_id, rating, lead(seq) OVER pair AS to_seq,
       CASE lead(status) OVER pair WHEN 'rate' THEN 'replaced' WHEN 'delete' THEN 'deleted'
            ELSE 'live' END AS state
FROM actions
WINDOW pair AS (PARTITION BY user_id, book_id ORDER BY seq)
QUALIFY rating IS NOT NULL
"""

TRANSITION_MATRIX = f"""{WITH_ACTIONS}
SELECT coalesce(previous_rating, 'none') AS from_rating, coalesce(rating, 'none') AS to_rating,
       count(*) AS actions, count(DISTINCT user_id) AS users
FROM actions
GROUP BY from_rating, to_rating
"""

DAILY_BOOK_SNAPSHOTS = f"""{WITH_ACTIONS}, standing AS (
    SELECT days.book_id, days.day, arg_max_null(points, seq) AS points
    FROM (SELECT DISTINCT book_id, day FROM actions) AS days
    JOIN actions ON actions.book_id = days.book_id AND actions.day <= days.day
    GROUP BY days.book_id, days.day, user_id
)
SELECT book_id, day, count(points) AS count, CAST(coalesce(sum(points), 0) AS BIGINT) AS sum,
       {average_sql("sum(points)", "count(points)")} AS average
FROM standing
GROUP BY book_id, day
"""

ORDER_CONFLICTS = f"""{WITH_ACTIONS}, by_time AS (
    SELECT user_id, book_id, seq AS time_seq, rating AS time_rating
    FROM actions
    QUALIFY row_number() OVER (PARTITION BY user_id, book_id ORDER BY ts_us DESC, seq DESC) = 1
)
SELECT user_id, book_id, seq AS arrival_seq, rating AS arrival_rating, time_seq, time_rating
FROM actions JOIN by_time USING (user_id, book_id)
WHERE is_last AND rating IS DISTINCT FROM time_rating
"""

KEY_COLLISIONS = f"""{WITH_ACTIONS}
SELECT user_id, book_id, record_key, count(*) OVER same_key AS pairs, seq AS last_seq,
       seq <> max(seq) OVER same_key AS overwritten
FROM (SELECT *, user_id || '-' || book_id AS record_key FROM actions WHERE is_last)
WINDOW same_key AS (PARTITION BY record_key)
QUALIFY pairs >= 2
"""
