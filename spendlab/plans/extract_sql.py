"""DuckDB reference queries that give the exact results of the jobs in ``extract``."""

from spendlab.plans.common_sql import (
    COLUMN_ORDER,
    COLUMNS,
    PAYMENTS,
    SPLIT,
    TIME_ORDER,
    bucket,
)

LOAD_PAYMENTS = """
SELECT billing_provider_npi_num AS provider_id, hcpcs_code AS procedure_code,
    claim_from_month AS claim_month, total_unique_beneficiaries AS beneficiaries,
    total_claims AS claim_count, total_paid AS paid
FROM provider_payments
"""

PAYMENT_FEATURES = f"""
SELECT {COLUMNS}, year, month, paid_per_claim, paid_per_beneficiary,
    CASE WHEN amount < 0 THEN 0 ELSE amount END AS paid_clamped, label
FROM {PAYMENTS}
"""

SAMPLE_AND_SPLIT = f"""
SELECT {COLUMNS}, {SPLIT} AS side FROM provider_payments WHERE {bucket("sample")} < 500
"""

STAGE_ROW_COUNTS = f"""
WITH marked AS (
    SELECT reason IS NULL AS usable, {bucket("sample")} < 500 AS sampled, {SPLIT} AS side
    FROM {PAYMENTS}
)
SELECT 'table' AS stage, count(*) AS num_rows FROM marked
UNION ALL SELECT 'usable', count(*) FROM marked WHERE usable
UNION ALL SELECT 'train', count(*) FROM marked WHERE usable AND side = 'train'
UNION ALL SELECT 'test', count(*) FROM marked WHERE usable AND side = 'test'
UNION ALL SELECT 'sample', count(*) FROM marked WHERE sampled
UNION ALL SELECT 'sample_train', count(*) FROM marked WHERE sampled AND side = 'train'
UNION ALL SELECT 'sample_test', count(*) FROM marked WHERE sampled AND side = 'test'
"""

SORTED_PAYMENTS = f"""
SELECT row_number() OVER (ORDER BY {TIME_ORDER}, {COLUMN_ORDER}) AS position, year, month, {COLUMNS}
FROM {PAYMENTS}
"""

CSV_ROUND_TRIP = f"SELECT {COLUMNS} FROM provider_payments"
