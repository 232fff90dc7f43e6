"""DuckDB reference queries for the exact final results of the streams in ``ingestion``."""

from spendlab.plans.common_sql import COLUMNS, KEY, LINES

STREAM_DELIVERY_FEATURES = f"""
SELECT line_id, year, month, paid_per_claim, paid_per_beneficiary, label,
    coalesce(reason, 'accepted') AS status
FROM {LINES}
"""

STREAM_LATEST_PAYMENTS = f"""
SELECT {COLUMNS}, line_id, count(*) OVER (PARTITION BY {KEY}) AS num_lines
FROM {LINES}
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY sent_at DESC, line_id DESC) = 1
"""
