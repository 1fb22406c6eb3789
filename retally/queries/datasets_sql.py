"""DuckDB CTEs that decode the datasets, and SQL helpers shared by the other ``*_sql`` modules."""


def json_objects_sql(table: str) -> str:
    """Return SQL that parses a log's JSON objects into ``names`` and ``items`` lists, in reverse field order."""
    return f"""
    SELECT *, list_reverse(json_keys(doc)) AS names, list_reverse(json_extract(doc, '$.*')) AS items,
           DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day
    FROM (
        SELECT seq, key, value, epoch_us(ts) AS ts_us,
               CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS ts_ms,
               CASE WHEN json_valid(value) AND regexp_matches(value, '^\\s*[{{]') THEN value END AS doc
        FROM {table})"""


def average_sql(sum_expr: str, count_expr: str) -> str:
    """Return SQL for a 32-bit float average that is 0 for an empty group."""
    quotient = f"CAST({sum_expr} AS FLOAT) / CAST({count_expr} AS FLOAT)"
    return f"CAST(CASE WHEN {count_expr} = 0 THEN 0 ELSE {quotient} END AS FLOAT)"


def explode_words_sql(text_expr: str) -> str:
    """Return SQL that explodes ``text_expr`` into one row per lowercased word."""
    return f"""unnest(CASE WHEN {text_expr} = '' OR rtrim({text_expr}, ' ') <> ''
                           THEN string_split(lower(rtrim({text_expr}, ' ')), ' ') END)"""


def _lenient_integer_sql(json_expr: str) -> str:
    text_expr = f"trim({json_expr} ->> '$', ' ')"
    return f"""
        CASE WHEN json_type({json_expr}) = 'BOOLEAN' THEN CAST({text_expr} = 'true' AS BIGINT)
             WHEN regexp_full_match({text_expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trunc(CAST({text_expr} AS DECIMAL(38, 18))) AS BIGINT)
             ELSE 0 END"""


WITH_ACTIONS = f"""
WITH RECURSIVE action_fields AS (
    SELECT *, items[list_position(names, 'user_id')] ->> '$' AS user_id,
           items[list_position(names, 'book_id')] ->> '$' AS book_id,
           items[list_position(names, 'rating')] AS rating_item
    FROM ({json_objects_sql("rating_actions")})
), action_records AS MATERIALIZED (
    SELECT seq, ts_us, ts_ms, day, key, value, user_id, book_id, rating_item ->> '$' AS rating,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN doc IS NULL THEN 'malformed'
                WHEN user_id IS NULL OR book_id IS NULL THEN 'missing_field'
                WHEN (rating_item ->> '$') IS NULL THEN 'delete'
                WHEN json_type(rating_item) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'rate'
                ELSE 'bad_rating' END AS status
    FROM action_fields
), actions AS MATERIALIZED (
    SELECT *, CAST(trunc(TRY_CAST(rating AS DOUBLE)) AS BIGINT) AS points,
           coalesce(rating, '0') AS bucket,
           CAST(floor(ts_ms / 30000) AS BIGINT) * 30000 AS window_start_ms,
           lag(rating) OVER pair AS previous_rating,
           CAST(trunc(TRY_CAST(lag(rating) OVER pair AS DOUBLE)) AS BIGINT) AS previous_points,
           lead(seq) OVER pair IS NULL AS is_last,
           lead(seq) OVER pair IS NULL AND rating IS NOT NULL AS is_live
    FROM action_records
    WHERE status IN ('rate', 'delete')
    WINDOW pair AS (PARTITION BY user_id, book_id ORDER BY seq)
), live AS (
    SELECT * FROM actions WHERE is_live
)"""

WITH_TRANSACTIONS = f"""
WITH RECURSIVE transaction_records AS MATERIALIZED (
    SELECT seq, ts_us, day, key, value,
           items[list_position(names, 'name')] AS name_item,
           items[list_position(names, 'amount')] AS amount_item,
           items[list_position(names, 'time')] AS time_item,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN doc IS NULL THEN 'malformed'
                WHEN key IS NULL THEN 'null_key'
                WHEN NOT list_has_all(names, ['amount', 'time']) THEN 'missing_field'
                ELSE 'ok' END AS status
    FROM ({json_objects_sql("account_transactions")})
), payments AS MATERIALIZED (
    SELECT seq, day, key AS customer, name_item ->> '$' AS name,
           {_lenient_integer_sql("amount_item")} AS amount,
           {_lenient_integer_sql("time_item")} AS time_ms
    FROM transaction_records
    WHERE status = 'ok'
)"""

WITH_CHOICES = """
WITH choices AS (
    SELECT seq, split_part(value, ',', 1) AS user_name, split_part(value, ',', 2) AS colour,
           DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS day,
           seq = max(seq) OVER (PARTITION BY split_part(value, ',', 1)) AS is_last
    FROM colour_lines
    WHERE split_part(value, ',', 2) IN ('red', 'green', 'blue')
)"""
