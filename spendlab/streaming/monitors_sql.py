"""DuckDB reference queries for the exact final results of the streams in ``monitors``."""

from spendlab.plans.common_sql import (
    IS_ANOMALY,
    KEY,
    LINES,
    PAYMENTS,
    R_SQUARED,
    SCORED_ENTRIES,
    with_period_sql,
    throughput_sql,
)

STREAM_MONTHLY_THROUGHPUT = f"""
SELECT * FROM {throughput_sql("(SELECT DISTINCT * FROM payment_deliveries)")}
"""

STREAM_DAILY_ARRIVALS = f"""
SELECT sent_date, count(*) AS num_lines, sum(copies - 1)::BIGINT AS num_resent,
    count(*) FILTER (12 * year + month < 12 * year(sent_date) + month(sent_date) - 3)
        AS num_backdated,
    sum(amount) AS total_paid
FROM (
    SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_date
    FROM {with_period_sql("(SELECT *, count(*) AS copies FROM payment_deliveries GROUP BY ALL)")}
)
GROUP BY sent_date
"""

STREAM_VOLUME_ANOMALIES = f"""
WITH new_keys AS (
    SELECT year, month, {KEY} FROM {LINES} EXCEPT SELECT year, month, {KEY} FROM {PAYMENTS}
), records AS (
    SELECT year, month, true AS added FROM new_keys
    UNION ALL SELECT year, month, false FROM {PAYMENTS}
)
SELECT *, {IS_ANOMALY} AS is_anomaly
FROM (
    SELECT year, month, count(*) FILTER (added) AS added_records, count(*) AS num_records
    FROM records GROUP BY year, month
)
"""

STREAM_RUN_ERROR = f"""
SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS scored_date, count(*) AS num_records,
    sqrt(avg(residual * residual)) AS rmse, avg(residual) AS avg_residual, {R_SQUARED} AS r2
FROM {SCORED_ENTRIES} GROUP BY run_id, scored_date
"""
