"""DuckDB SQL reference implementations of the account queries."""

from retally.queries.datasets_sql import WITH_TRANSACTIONS

_BALANCE_AGGREGATES = """count(*) + 1 AS count, CAST(sum(amount) AS BIGINT) AS balance,
       greatest(max(time_ms), 0) AS time_ms"""

_STATUS_JSON = (
    """printf('{"count":%d,"balance":%d,"time":%d}', count, balance, time_ms)"""
)

DECODED_TRANSACTIONS = f"""{WITH_TRANSACTIONS}
SELECT seq, status, customer, name, amount, time_ms
FROM transaction_records LEFT JOIN payments USING (seq)
"""

BALANCES = f"{WITH_TRANSACTIONS} SELECT customer, {_BALANCE_AGGREGATES} FROM payments GROUP BY customer"

PUBLISHED_STATUSES = f"SELECT *, {_STATUS_JSON} AS status_json FROM ({BALANCES})"

BALANCE_HISTORY = f"""{WITH_TRANSACTIONS}
SELECT seq, customer, row_number() OVER account + 1 AS count,
       CAST(sum(amount) OVER account AS BIGINT) AS balance,
       greatest(max(time_ms) OVER account, 0) AS time_ms
FROM payments
WINDOW account AS (PARTITION BY customer ORDER BY seq)
"""

STATUS_FEED = (
    f"SELECT seq, customer, {_STATUS_JSON} AS status_json FROM ({BALANCE_HISTORY})"
)

OVERFLOW_AUDIT = f"""
WITH judged AS (
    SELECT *, balance NOT BETWEEN -2147483648 AND 2147483647 AS outside FROM ({BALANCE_HISTORY})
), audited AS (
    SELECT customer, min(seq) FILTER (outside) AS first_seq,
           count(*) FILTER (outside) AS statuses_outside, arg_max(balance, seq) AS balance
    FROM judged
    GROUP BY customer
    HAVING bool_or(outside)
)
SELECT *, ((balance + 2147483648) & 4294967295) - 2147483648 AS wrapped_balance FROM audited
"""

DUPLICATE_AUDIT = f"""{WITH_TRANSACTIONS}, sent AS (
    SELECT customer, amount, seq > min(seq) OVER (PARTITION BY ts_us, key, value) AS is_resend
    FROM payments JOIN transaction_records USING (seq)
)
SELECT customer, count(*) FILTER (is_resend) AS resends, CAST(sum(amount) AS BIGINT) AS balance,
       CAST(sum(amount) FILTER (NOT is_resend) AS BIGINT) AS balance_without_resends
FROM sent
GROUP BY customer
HAVING bool_or(is_resend)
"""

DAILY_STATEMENTS = f"""{WITH_TRANSACTIONS}
SELECT customer, day, count(*) AS transactions,
       CAST(sum(sum(amount)) OVER account - sum(amount) AS BIGINT) AS opening,
       CAST(coalesce(sum(amount) FILTER (amount > 0), 0) AS BIGINT) AS paid_in,
       CAST(coalesce(sum(-amount) FILTER (amount < 0), 0) AS BIGINT) AS paid_out,
       CAST(sum(sum(amount)) OVER account AS BIGINT) AS closing
FROM payments
GROUP BY customer, day
WINDOW account AS (PARTITION BY customer ORDER BY day)
"""

BALANCES_WITHOUT_OVERDRAFT = f"""{WITH_TRANSACTIONS}, numbered AS MATERIALIZED (
    SELECT customer, seq, amount, row_number() OVER (PARTITION BY customer ORDER BY seq) AS step
    FROM payments
), walk AS (
    SELECT DISTINCT customer, 0::BIGINT AS step, NULL::BIGINT AS seq, 0::BIGINT AS balance,
           NULL::BOOLEAN AS covered
    FROM numbered
    UNION ALL
    SELECT next.customer, next.step, next.seq,
           CASE WHEN balance + amount >= 0 THEN balance + amount ELSE balance END,
           balance + amount >= 0
    FROM walk JOIN numbered AS next ON next.customer = walk.customer AND next.step = walk.step + 1
)
SELECT customer, count(*) FILTER (covered) AS accepted, count(*) FILTER (NOT covered) AS declined,
       arg_max(balance, step) AS balance, min(seq) FILTER (NOT covered) AS first_declined_seq
FROM walk
GROUP BY customer
"""

MERGED_BALANCES = f"""{WITH_TRANSACTIONS}, dated AS (
    SELECT *, day = (SELECT max(day) FROM transaction_records) AS on_last_day FROM payments
)
SELECT customer, {_BALANCE_AGGREGATES},
       CASE WHEN bool_and(on_last_day) THEN 'inserted'
            WHEN bool_or(on_last_day) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM dated
GROUP BY customer
"""

PUBLISHED_SENDS = """
SELECT DISTINCT send_id, name AS record_key,
       CAST(json_object('name', name, 'amount', amount, 'time', time_ms) AS VARCHAR) AS record_value
FROM transaction_sends
"""

BALANCES_WITH_SENDS = f"""{WITH_TRANSACTIONS}, everything AS (
    SELECT customer, amount, time_ms FROM payments
    UNION ALL
    SELECT name, coalesce(amount, 0), coalesce(time_ms, 0)
    FROM (SELECT DISTINCT * FROM transaction_sends WHERE name IS NOT NULL)
)
SELECT customer, {_BALANCE_AGGREGATES} FROM everything GROUP BY customer
"""
