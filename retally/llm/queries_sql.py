"""DuckDB reference SQL for testing the corpus queries that have exact results, joining on full strings."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_HAS_WORD_SQL = r"regexp_matches(line, '[^\x20\x09-\x0D]')"
_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _word_windows_sql(table: str, key: str, words: str, width: int) -> str:
    """Build a query that returns one row per word.

    Each row has the word's one-based position ``pos``, the text's word count ``n``, and the n-gram
    ``run`` that starts at that word.
    """
    return f"""
    SELECT {key}, pos, n, string_agg(word, ' ') OVER (
        PARTITION BY number ORDER BY pos ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run
    FROM (
        SELECT {key}, number, unnest(words) AS word, generate_subscripts(words, 1) AS pos, len(words) AS n
        FROM (SELECT {key}, row_number() OVER () AS number, {words} AS words FROM {table})
    )"""


RULE_VERDICTS = rf"""
WITH repeated AS (
    SELECT doc_id, pos FROM ({_word_windows_sql("documents", "doc_id", _WORDS_SQL, 8)})
    WHERE pos + 7 <= n QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS words
    FROM (SELECT doc_id, unnest(range(pos, pos + 8)) AS place FROM repeated) GROUP BY doc_id
),
duplicates AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE {_HAS_WORD_SQL} GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len({_WORDS_SQL}) AS n_words,
        length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        coalesce(lines, 0) AS n_dup_lines, coalesce(words, 0) AS n_repeat_words,
        len(regexp_extract_all(coalesce(text, ''), '\p{{Lu}}\p{{Lu}}+')) AS capitals,
        len([word FOR word IN {_WORDS_SQL} IF regexp_matches(word, '\pL')]) AS lettered
    FROM documents LEFT JOIN covered USING (doc_id) LEFT JOIN duplicates USING (doc_id)
)
SELECT * EXCLUDE (capitals, lettered), n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND 10 * n_dup_lines <= n_words AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 4 * n_symbols <= n_words AND 2 * capitals <= n_words AND 10 * lettered >= 6 * n_words AS kept
FROM measured
"""

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INT AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
worded AS (
    SELECT doc_id, number, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content,
        row_number() OVER (PARTITION BY doc_id ORDER BY number) AS pos
    FROM lines WHERE {_HAS_WORD_SQL}
),
triples AS (
    SELECT doc_id, pos, content, lead(content) OVER w AS second, lead(content, 2) OVER w AS third
    FROM worded WINDOW w AS (PARTITION BY doc_id ORDER BY pos)
),
later AS (
    SELECT doc_id, pos FROM triples WHERE third IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content, second, third ORDER BY doc_id, pos) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(pos, pos + 3)) AS pos FROM later),
spans AS (
    SELECT doc_id, min(number) AS first, max(number) AS last
    FROM (
        SELECT doc_id, number, pos - row_number() OVER (PARTITION BY doc_id ORDER BY pos) AS island
        FROM covered JOIN worded USING (doc_id, pos)
    ) GROUP BY doc_id, island
),
texts AS (
    SELECT l.doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (first IS NULL), '') AS text,
        count(*) AS n_lines, count(first) AS n_removed
    FROM lines l LEFT JOIN spans s ON l.doc_id = s.doc_id AND number BETWEEN first AND last GROUP BY l.doc_id
),
listed AS (SELECT doc_id, list({{'first': first, 'last': last}} ORDER BY first) AS cuts FROM spans GROUP BY doc_id)
SELECT doc_id, texts.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
    coalesce(cuts, []) AS removed_spans
FROM documents LEFT JOIN texts USING (doc_id) LEFT JOIN listed USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH wanted AS (
    SELECT item_id::VARCHAR AS item, run, least(n, 10) AS width, split_part(run, ' ', 1) AS head
    FROM ({_word_windows_sql("benchmark", "item_id", _NORMALIZED_WORDS_SQL, 10)}) WHERE pos = 1 OR pos + 9 <= n
),
runs AS MATERIALIZED ({_word_windows_sql("documents", "doc_id", _NORMALIZED_WORDS_SQL, 10)}),
matches AS (
    SELECT doc_id, pos, width, item FROM runs JOIN wanted USING (run) WHERE width = 10
    UNION ALL
    SELECT doc_id, pos, width, item FROM runs r JOIN wanted w ON split_part(r.run, ' ', 1) = head
    WHERE width < 10 AND starts_with(r.run || ' ', w.run || ' ')
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS words, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS ids
    FROM (SELECT doc_id, item, unnest(range(pos, pos + width)) AS place FROM matches) GROUP BY doc_id
)
SELECT doc_id, len({_NORMALIZED_WORDS_SQL}) AS n_words, coalesce(words, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, words IS NOT NULL AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
"""
