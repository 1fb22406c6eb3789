"""DuckDB SQL for the graph queries and bias-adjusted averages."""

from retally.queries.datasets_sql import WITH_ACTIONS

_WITH_EDGES = f"""{WITH_ACTIONS}, links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY node) AS degree
    FROM (SELECT 'user' || user_id AS node, 'book' || book_id AS neighbour FROM live
          UNION ALL
          SELECT 'book' || book_id, 'user' || user_id FROM live)
)"""

SIMILAR_BOOKS = f"""{WITH_ACTIONS}, sized AS (
    SELECT user_id, book_id, count(*) OVER (PARTITION BY book_id) AS readers FROM live
), scored AS (
    SELECT one.book_id, other.book_id AS other_book_id, count(*) AS shared,
           count(*) / sqrt(one.readers * other.readers) AS similarity
    FROM sized AS one JOIN sized AS other
      ON one.user_id = other.user_id AND one.book_id <> other.book_id
    GROUP BY one.book_id, other.book_id, one.readers, other.readers
    HAVING shared >= 3
)
SELECT book_id, CAST(row_number() OVER closest AS INTEGER) AS position, other_book_id, shared,
       similarity
FROM scored
WINDOW closest AS (PARTITION BY book_id ORDER BY round(similarity, 9) DESC, other_book_id)
QUALIFY position <= 10
"""

CONNECTED_COMPONENTS = f"""{_WITH_EDGES}, reach AS (
    SELECT DISTINCT node, least(node, min(neighbour) OVER (PARTITION BY node)) AS label, 0 AS step,
           true AS changed
    FROM links
    UNION ALL
    SELECT own.node, least(own.label, min(other.label)), own.step + 1, min(other.label) < own.label
    FROM (SELECT * FROM reach QUALIFY bool_or(changed) OVER ()) AS own
    JOIN links ON links.node = own.node
    JOIN reach AS other ON other.node = links.neighbour
    GROUP BY own.node, own.label, own.step
), labelled AS (
    SELECT node[:4] AS kind, node[5:] AS id, min(label)[5:] AS component FROM reach GROUP BY node
)
SELECT *, count(*) FILTER (kind = 'user') OVER (PARTITION BY component) AS users,
       count(*) FILTER (kind = 'book') OVER (PARTITION BY component) AS books
FROM labelled
"""

BOOK_PAGERANK = f"""{_WITH_EDGES}, scores AS (
    SELECT node, 0 AS step, count(*) OVER () AS nodes, count(*) AS readers,
           1 / count(*) OVER () AS score
    FROM links
    GROUP BY node
    UNION ALL
    SELECT neighbour, step + 1, nodes, count(*), 0.15 / nodes + 0.85 * sum(score / degree)
    FROM scores JOIN links USING (node)
    WHERE step < 20
    GROUP BY neighbour, step, nodes
)
SELECT node[5:] AS book_id, readers, score FROM scores WHERE step = 20 AND node[:4] = 'book'
"""

ADJUSTED_AVERAGES = f"""{WITH_ACTIONS}, rated AS MATERIALIZED (
    SELECT *, avg(points) OVER () AS mean
    FROM (SELECT 'user' || user_id AS node, 'book' || book_id AS neighbour, points FROM live
          UNION ALL
          SELECT 'book' || book_id, 'user' || user_id, points FROM live)
), shifts AS (
    SELECT DISTINCT node, 0 AS step, mean, 0::BIGINT AS count, 0::DOUBLE AS shift
    FROM rated
    WHERE node[:4] = 'user'
    UNION ALL
    SELECT neighbour, step + 1, rated.mean, count(*), sum(points - rated.mean - shift) / (count(*) + 5)
    FROM shifts JOIN rated USING (node)
    WHERE step < 19
    GROUP BY neighbour, step, rated.mean
)
SELECT node[5:] AS book_id, count, mean + shift AS adjusted_average FROM shifts WHERE step = 19
"""
