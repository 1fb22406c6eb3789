"""DuckDB SQL equivalents of the word count queries."""

from retally.queries.datasets_sql import explode_words_sql

DOCUMENT_WORD_COUNTS = f"""
SELECT word, count(*) AS count FROM (SELECT {explode_words_sql("text")} AS word FROM documents) GROUP BY word
"""

PUBLISHED_WORD_COUNTS = f"""
SELECT word, count(*) AS count, printf('%016X', count(*)) AS value_hex
FROM (SELECT {explode_words_sql("value")} AS word FROM text_lines)
GROUP BY word
"""

COALESCED_UPDATES = f"""
WITH timed AS (
    SELECT value, max(epoch_us(ts)) OVER (ORDER BY seq) AS stream_us FROM text_lines
), occurrences AS (
    SELECT (CAST(floor(stream_us / 30000000) AS BIGINT) + 1) * 30000 AS flush_ms,
           {explode_words_sql("value")} AS word
    FROM timed
)
SELECT flush_ms, word, count(*) AS added,
       CAST(sum(count(*)) OVER (PARTITION BY word ORDER BY flush_ms) AS BIGINT) AS count
FROM occurrences
GROUP BY flush_ms, word
"""
