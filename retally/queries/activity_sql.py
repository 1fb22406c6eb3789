"""DuckDB SQL for the rating activity queries."""

from retally.queries.datasets_sql import WITH_ACTIONS, average_sql

BOOK_ACTION_COUNTS = f"""{WITH_ACTIONS}
SELECT book_id, count(*) AS count FROM action_records WHERE book_id IS NOT NULL GROUP BY book_id
"""

BOOK_ACTION_HISTORY = f"""{WITH_ACTIONS}
SELECT seq, book_id, row_number() OVER (PARTITION BY book_id ORDER BY seq) AS count
FROM action_records
WHERE book_id IS NOT NULL
"""

BOOK_SUMMARY = f"""{WITH_ACTIONS}
SELECT action_records.book_id, count(*) AS actions, count(points) AS live_ratings,
       {average_sql("sum(points)", "count(points)")} AS average,
       rank() OVER (ORDER BY count(*) DESC) AS action_rank
FROM action_records LEFT JOIN live USING (seq)
WHERE action_records.book_id IS NOT NULL
GROUP BY action_records.book_id
"""

DAILY_TOP_BOOKS = f"""{WITH_ACTIONS}, ranked AS (
    SELECT day, book_id, count(*) AS actions,
           row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, book_id) AS position
    FROM action_records
    WHERE book_id IS NOT NULL
    GROUP BY day, book_id
)
SELECT today.day, CAST(today.position AS INTEGER) AS position, today.book_id, today.actions,
       coalesce(eve.actions, 0) AS previous_actions, eve.position AS previous_position
FROM ranked AS today LEFT JOIN ranked AS eve ON eve.book_id = today.book_id AND eve.day = today.day - 1
WHERE today.position <= 10
"""

WINDOWED_COUNTS = f"""{WITH_ACTIONS}
SELECT bucket AS rating, window_start_ms,
       printf('[%s:%s/%s]', bucket, strftime(make_timestamp(window_start_ms * 1000), '%H:%M:%S'),
              strftime(make_timestamp((window_start_ms + 30000) * 1000), '%H:%M:%S')) AS label,
       count(*) AS count
FROM actions
GROUP BY bucket, window_start_ms
"""

WINDOWED_COUNT_HISTORY = f"""{WITH_ACTIONS}, judged AS (
    SELECT seq, bucket AS rating, window_start_ms,
           coalesce(max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    >= window_start_ms + 30000 + 86400000, false) AS expired
    FROM actions
)
SELECT *, CASE WHEN NOT expired
               THEN row_number() OVER (PARTITION BY rating, window_start_ms, expired ORDER BY seq)
          END AS count
FROM judged
"""

WINDOW_ROLLUP = f"""{WITH_ACTIONS}, counted AS (
    SELECT window_seconds,
           CAST(floor(ts_ms / (window_seconds * 1000)) AS BIGINT) * window_seconds * 1000
               AS window_start_ms,
           bucket AS rating, count(*) AS count
    FROM (SELECT ts_ms, bucket, unnest([300, 3600, 86400]) AS window_seconds FROM actions)
    GROUP BY ALL
)
SELECT *, count / sum(count) OVER (PARTITION BY window_seconds, window_start_ms) AS share
FROM counted
"""
