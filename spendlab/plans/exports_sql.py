"""DuckDB reference queries for the jobs in ``exports``."""

from spendlab.plans.common_sql import PAYMENTS, SPLIT

_WITH_GRAINS = f"""
WITH payments AS {PAYMENTS},
by_period AS (SELECT DISTINCT year, month FROM payments),
by_year AS (SELECT DISTINCT year FROM payments),
by_month AS (SELECT DISTINCT month FROM payments),
volume_reports (report, num_rows, num_columns) AS (
    SELECT 'monthly_volume', count(*), 3 FROM by_period
    UNION ALL SELECT 'monthly_throughput', count(*), 5 FROM by_period
    UNION ALL SELECT 'volume_anomalies', count(*), 6 FROM by_period
    UNION ALL SELECT 'cumulative_volume', count(*), 6 FROM by_period
    UNION ALL SELECT 'annual_volume', count(*), 4 FROM by_year
    UNION ALL SELECT 'seasonal_cycle', count(*), 4 FROM by_month
)"""

EXPORT_VOLUME_REPORTS = f"""{_WITH_GRAINS}
SELECT report, num_rows, (SELECT count(*) FROM payments) AS records_covered FROM volume_reports
"""

EXPORT_REPORTS = f"""{_WITH_GRAINS},
test AS (SELECT year, month FROM payments WHERE reason IS NULL AND {SPLIT} = 'test')
SELECT * FROM volume_reports
UNION ALL SELECT 'monthly_fit', count(DISTINCT row(year, month)), 4 FROM test
UNION ALL SELECT 'monthly_error', count(DISTINCT row(year, month)), 5 FROM test
UNION ALL SELECT 'residual_detail', count(*), 6 FROM test
UNION ALL SELECT 'importance_matrix', count(DISTINCT hcpcs_code) + 7, 6 FROM payments
UNION ALL SELECT 'model_comparison', 4, 7
"""
