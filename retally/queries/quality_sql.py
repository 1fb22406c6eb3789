"""DuckDB SQL for the data quality checks and profiling queries."""

from retally.queries.datasets_sql import (
    WITH_ACTIONS,
    WITH_TRANSACTIONS,
    json_objects_sql,
)

_LOG_TABLES = ("rating_actions", "account_transactions", "colour_lines", "text_lines")


def _union_logs_sql(columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS source, {columns} FROM {table}" for table in _LOG_TABLES
    )


REJECTED_RECORDS = f"""
SELECT 'text_lines' AS source, seq, 'null_value' AS reason, value AS raw_value
FROM text_lines
WHERE value IS NULL
UNION ALL
SELECT 'colour_lines', seq, CASE WHEN value IS NULL THEN 'null_value' ELSE 'no_colour' END, value
FROM colour_lines
WHERE value IS NULL
   OR (length(value) > 3 AND contains(value, ',') AND NOT contains(rtrim(value, ','), ','))
UNION ALL ({WITH_ACTIONS}
SELECT 'rating_actions', seq, status, value
FROM action_records
WHERE status NOT IN ('rate', 'delete'))
UNION ALL ({WITH_TRANSACTIONS}
SELECT 'account_transactions', seq, status, value
FROM transaction_records
WHERE status IN ('malformed', 'missing_field'))
"""

AUDIT_RESULTS = f"""
SELECT source, records, count(seq) AS rejected, min(seq) AS first_seq,
       arg_min(reason, seq) AS first_reason, count(seq) = 0 AS passed
FROM ({_union_logs_sql("count(*) AS records")}) LEFT JOIN ({REJECTED_RECORDS}) USING (source)
GROUP BY source, records
"""

FIELD_PROFILE = f"""
WITH objects AS (
    SELECT 'rating_actions' AS source, * FROM ({json_objects_sql("rating_actions")})
    UNION ALL
    SELECT 'account_transactions', * FROM ({json_objects_sql("account_transactions")})
), fields AS (
    SELECT source, seq, field, lower(json_type(items[list_position(names, field)])) AS kind
    FROM (SELECT *, unnest(list_distinct(names)) AS field FROM objects)
)
SELECT source, field,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            ELSE coalesce(kind, 'null') END AS json_type,
       count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq
FROM fields
GROUP BY ALL
"""

LATENESS_PROFILE = f"""
WITH late AS (
    SELECT source, max(ts_ms) OVER (PARTITION BY source ORDER BY seq) - ts_ms AS lateness
    FROM ({_union_logs_sql("seq, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS ts_ms")})
)
SELECT source,
       CASE WHEN lateness >= 86400000 THEN 'overdue'
            WHEN lateness >= 3600000 THEN 'under_24h'
            WHEN lateness >= 30000 THEN 'under_1h'
            WHEN lateness > 0 THEN 'under_30s'
            ELSE 'in_order' END AS band,
       count(*) AS records, max(lateness) AS max_lateness_ms
FROM late
GROUP BY ALL
"""
