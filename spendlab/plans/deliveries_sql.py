"""DuckDB reference queries for the jobs in ``deliveries``."""

from spendlab.plans.common_sql import (
    COLUMNS,
    FEATURES,
    KEY,
    LINES,
    PAYMENTS,
    LATEST_LINES,
    with_period_sql,
    null_safe_equals,
    throughput_sql,
)

MERGE_DELIVERIES = f"""
SELECT {COLUMNS}, line_id FROM {LATEST_LINES}
UNION ALL
SELECT {COLUMNS}, NULL FROM provider_payments AS stored
WHERE NOT EXISTS (SELECT 1 FROM payment_deliveries AS line WHERE {null_safe_equals(KEY, "stored", "line")})
"""

REFRESH_MONTHLY_THROUGHPUT = f"""
SELECT *,
    (SELECT count(*) FROM {PAYMENTS} AS old WHERE {null_safe_equals("year, month", "old", "months")})
        AS records_before,
    EXISTS (SELECT 1 FROM {LINES} AS line WHERE {null_safe_equals("year, month", "line", "months")})
        AS refreshed
FROM {throughput_sql(f"({MERGE_DELIVERIES})")} AS months
"""

DELIVERY_RESTATEMENTS = f"""
SELECT year, month, count(line_id) AS lines_applied,
    count(*) FILTER (NOT merged) - count(*) FILTER (merged AND line_id IS NULL) AS records_replaced,
    coalesce(sum(amount) FILTER (NOT merged), 0) AS paid_before,
    coalesce(sum(amount) FILTER (merged), 0) AS paid_after
FROM (
    SELECT year, month, amount, line_id, true AS merged FROM {with_period_sql(f"({MERGE_DELIVERIES})")}
    UNION ALL SELECT year, month, amount, NULL, false FROM {PAYMENTS}
)
GROUP BY year, month
"""

_DRIFT_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS variable, {name}::DOUBLE AS value, delivered FROM usable"
    for name in (*FEATURES[2:], "total_paid")
)

DELIVERY_DRIFT = f"""
WITH usable AS (
    SELECT *, false AS delivered FROM {PAYMENTS} WHERE reason IS NULL
    UNION ALL BY NAME SELECT *, true AS delivered FROM {LINES} WHERE reason IS NULL
), bins AS (
    SELECT variable, count(*) FILTER (NOT delivered) AS olds, count(*) FILTER (delivered) AS news
    FROM ({_DRIFT_VALUES})
    GROUP BY variable, sign(value), floor(log2(greatest(floor(abs(value)), 1)))
), shares AS (
    SELECT *, (olds + 0.5) / sum(olds + 0.5) OVER (PARTITION BY variable) AS p,
        (news + 0.5) / sum(news + 0.5) OVER (PARTITION BY variable) AS q
    FROM bins
)
SELECT variable, sum(olds)::BIGINT AS old_rows, sum(news)::BIGINT AS new_rows,
    CASE WHEN old_rows > 0 AND new_rows > 0 THEN sum((q - p) * ln(q / p)) END AS psi
FROM shares GROUP BY variable
"""
