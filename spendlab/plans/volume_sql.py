"""DuckDB reference queries that reproduce the exact results of the jobs in ``volume``."""

from spendlab.plans.common_sql import (
    IS_ANOMALY,
    PAYMENTS,
    SPLIT,
    TIME_ORDER,
    throughput_sql,
)

_MONTHS = throughput_sql("provider_payments")

MONTHLY_VOLUME = f"SELECT year, month, num_records FROM {_MONTHS}"

MONTHLY_THROUGHPUT = f"SELECT * FROM {_MONTHS}"

VOLUME_ANOMALIES = f"SELECT *, {IS_ANOMALY} AS is_anomaly FROM {_MONTHS}"

CUMULATIVE_VOLUME = f"""
SELECT *, (sum(num_records) OVER (ORDER BY {TIME_ORDER}))::BIGINT AS cumulative_records
FROM {_MONTHS}
"""

ANNUAL_VOLUME = f"""
SELECT year, count(*) AS num_records, sum(amount) AS total_paid, avg(amount) AS avg_paid
FROM {PAYMENTS} GROUP BY year
"""

_CYCLE = "month, avg(amount) AS avg_paid, avg(label) AS avg_log_actual, count(*) AS month_count"

SEASONAL_CYCLE = f"SELECT {_CYCLE} FROM {PAYMENTS} GROUP BY month"

HOLDOUT_SEASONAL_CYCLE = f"""
SELECT {_CYCLE} FROM {PAYMENTS} WHERE reason IS NULL AND {SPLIT} = 'test' GROUP BY month
"""
