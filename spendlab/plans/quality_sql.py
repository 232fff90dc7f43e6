"""DuckDB reference queries that give the exact results of the jobs in ``quality``."""

from itertools import combinations

from spendlab.plans.common_sql import COLUMNS, FEATURES, MEASURES, KEY, PAYMENTS

QUARANTINE_PAYMENTS = (
    f"SELECT {COLUMNS}, reason FROM {PAYMENTS} WHERE reason IS NOT NULL"
)

MONTHLY_DATA_QUALITY = f"""
SELECT year, month, count(*) AS num_records,
    count(*) FILTER (trim(coalesce(billing_provider_npi_num, ''), ' ') = '') AS missing_provider,
    count(*) FILTER (trim(coalesce(hcpcs_code, ''), ' ') = '') AS missing_code,
    count(*) FILTER (total_unique_beneficiaries IS NULL OR total_claims IS NULL) AS missing_count,
    count(*) FILTER (total_unique_beneficiaries <= 0 OR total_claims <= 0) AS nonpositive_count,
    count(*) FILTER (amount IS NULL) AS missing_paid,
    count(*) FILTER (amount < 0) AS negative_paid,
    count(*) FILTER (reason IS NULL) AS usable_records,
    count(*) - count(DISTINCT row({COLUMNS})) AS surplus_copies
FROM {PAYMENTS} GROUP BY year, month
"""

REPEATED_KEYS = f"""
SELECT {KEY}, count(*) AS num_records, count(DISTINCT row({MEASURES})) AS num_versions,
    min(amount) AS min_paid, max(amount) AS max_paid
FROM {PAYMENTS} GROUP BY {KEY} HAVING count(*) > 1
"""

_PROFILED = {
    **{name: name for name in FEATURES},
    "total_paid": "amount",
    "label": "label",
}

NUMERIC_PROFILE = f"WITH payments AS {PAYMENTS}" + " UNION ALL ".join(f"""
    SELECT '{variable}' AS variable, count({column}) AS num_values,
        count(*) - count({column}) AS num_missing, avg({column}) AS mean,
        stddev_samp({column}) AS stddev,
        min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value
    FROM payments""" for variable, column in _PROFILED.items())

_WITH_USABLE = f"WITH usable AS (SELECT * FROM {PAYMENTS} WHERE reason IS NULL)"

FEATURE_CORRELATIONS = _WITH_USABLE + " UNION ALL ".join(f"""
    SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS num_rows,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM usable""" for a, b in combinations([*FEATURES, "label"], 2))
