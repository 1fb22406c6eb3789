"""DuckDB SQL equivalents of the live ratings queries."""

from retally.queries.datasets_sql import WITH_ACTIONS, average_sql


def _statistics_sql(group_column: str) -> str:
    return f"""{WITH_ACTIONS}, totals AS (
    SELECT {group_column}, count(*) FILTER (is_live) AS count,
           CAST(coalesce(sum(points) FILTER (is_live), 0) AS BIGINT) AS sum
    FROM actions
    WHERE rating IS NOT NULL
    GROUP BY {group_column}
)
SELECT *, {average_sql("sum", "count")} AS average FROM totals
"""


DECODED_ACTIONS = f"""{WITH_ACTIONS}
SELECT seq, action_records.status, actions.user_id, actions.book_id, actions.rating, points
FROM action_records LEFT JOIN actions USING (seq)
"""

CHANGELOG = f"""{WITH_ACTIONS}
SELECT seq, user_id, book_id, user_id || '-' || book_id AS record_key,
       CASE WHEN status = 'rate' THEN value END AS record_value
FROM actions
"""

LIVE_RATINGS = f"{WITH_ACTIONS} SELECT user_id, book_id, rating, seq FROM live"

DISTRIBUTION = f"""{WITH_ACTIONS}
SELECT rating, count(*) FILTER (is_live) AS count FROM actions WHERE status = 'rate' GROUP BY rating
"""

USER_STATISTICS = _statistics_sql("user_id")

BOOK_STATISTICS = _statistics_sql("book_id")

TOP_RATED_BOOKS = f"""
SELECT CAST(row_number() OVER (ORDER BY sum / count DESC, count DESC, book_id) AS INTEGER) AS position,
       book_id, count, average
FROM ({BOOK_STATISTICS})
WHERE count >= 10
QUALIFY position <= 100
"""

LAST_ACTIONS = f"""{WITH_ACTIONS}
SELECT user_id, book_id, rating, status = 'delete' AS deleted, seq FROM actions WHERE is_last
"""

BOOKS_CHANGED_ON_LAST_DAY = f"""{WITH_ACTIONS}, flagged AS (
    SELECT *, in_base AND seq = max(seq) OVER (PARTITION BY user_id, book_id, in_base) AS was_last
    FROM (SELECT *, day < (SELECT max(day) FROM action_records) AS in_base FROM actions)
), books AS (
    SELECT book_id,
           CAST(sum(was_last::INTEGER) FILTER (in_base) AS BIGINT) AS old_count,
           CAST(sum(was_last::INTEGER * points) FILTER (in_base) AS BIGINT) AS old_sum,
           CAST(sum(is_last::INTEGER) AS BIGINT) AS new_count,
           CAST(sum(is_last::INTEGER * points) AS BIGINT) AS new_sum
    FROM flagged
    WHERE status = 'rate'
    GROUP BY book_id
)
SELECT * FROM books
WHERE old_count IS DISTINCT FROM new_count OR old_sum IS DISTINCT FROM new_sum
"""

COMPACTED_CHANGELOG = f"""{WITH_ACTIONS}
SELECT user_id, book_id, seq, CASE WHEN is_live THEN value END AS record_value
FROM actions
WHERE is_live OR (is_last AND ts_us >= (SELECT max(ts_us) FROM actions) - 86400000000)
"""
