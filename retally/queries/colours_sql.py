"""DuckDB SQL for the favourite colour queries."""

from retally.queries.datasets_sql import WITH_CHOICES

VALID_CHOICES = f"{WITH_CHOICES} SELECT seq, user_name, colour FROM choices"

CURRENT_COLOURS = (
    f"{WITH_CHOICES} SELECT user_name, colour, seq FROM choices WHERE is_last"
)

COLOUR_COUNTS = f"""{WITH_CHOICES}
SELECT colour, count(*) FILTER (is_last) AS count FROM choices GROUP BY colour
"""

PUBLISHED_COLOUR_COUNTS = (
    f"SELECT *, printf('%016X', count) AS value_hex FROM ({COLOUR_COUNTS})"
)

COLOUR_COUNT_HISTORY = f"""{WITH_CHOICES}, changes AS (
    SELECT seq, 1 AS weight, colour FROM choices
    UNION ALL
    SELECT lead(seq) OVER (PARTITION BY user_name ORDER BY seq), -1, colour FROM choices
)
SELECT *, CAST(sum(weight) OVER (PARTITION BY colour ORDER BY seq, weight) AS BIGINT) AS count
FROM changes
WHERE seq IS NOT NULL
"""

DAILY_FLOWS = f"""{WITH_CHOICES}, holdings AS (
    SELECT days.day, user_name, arg_max(colour, seq) AS holds,
           arg_max(colour, seq) FILTER (choices.day < days.day) AS held
    FROM (SELECT DISTINCT day FROM choices) AS days JOIN choices ON choices.day <= days.day
    GROUP BY days.day, user_name
)
SELECT day, colour, count(*) FILTER (holds = colour) AS users,
       count(*) FILTER (holds = colour AND held IS DISTINCT FROM colour) AS gained,
       count(*) FILTER (held = colour AND holds <> colour) AS lost
FROM (SELECT *, unnest((SELECT list(DISTINCT colour) FROM choices)) AS colour FROM holdings)
GROUP BY day, colour
"""
