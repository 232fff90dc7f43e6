"""DuckDB reference queries that give the exact results of the jobs in ``spending``."""

from spendlab.plans.common_sql import COLUMN_ORDER, COLUMNS, KEY, PAYMENTS

_PAYMENTS_WITH_AMOUNT = f"(SELECT * FROM {PAYMENTS} WHERE amount IS NOT NULL)"
_BILLED_PAYMENTS = f"(SELECT * FROM {_PAYMENTS_WITH_AMOUNT} WHERE hcpcs_code IS NOT NULL AND total_claims > 0)"
_PROVIDER_MONTHS = f"""(
    SELECT billing_provider_npi_num, year, month, count(*) AS num_records,
        coalesce(sum(amount), 0) AS total_paid, list(DISTINCT hcpcs_code) AS codes
    FROM {PAYMENTS}
    WHERE billing_provider_npi_num IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY billing_provider_npi_num, year, month
)"""

TOP_PAYMENTS = " UNION ALL ".join(
    f"""
    SELECT '{ranking}' AS ranking,
        (row_number() OVER (ORDER BY {sort_expr} DESC, {COLUMN_ORDER}))::INTEGER AS rank, {COLUMNS}
    FROM {_PAYMENTS_WITH_AMOUNT} QUALIFY rank <= 10"""
    for ranking, sort_expr in (("value", "amount"), ("magnitude", "abs(amount)"))
)

RUNNING_PAID_TOTAL = f"""
SELECT {KEY}, total_paid,
    count(*) OVER larger AS cumulative_records, sum(amount) OVER larger AS cumulative_paid
FROM {_PAYMENTS_WITH_AMOUNT} WINDOW larger AS (ORDER BY amount DESC)
"""

PROVIDER_VOLUME_ANOMALIES = f"""
SELECT *, coalesce(num_records - threshold > 1e-9, false)::INTEGER AS is_anomaly
FROM (
    SELECT billing_provider_npi_num, year, month, num_records,
        avg(num_records) OVER provider + 2 * stddev_samp(num_records) OVER provider AS threshold
    FROM {_PROVIDER_MONTHS} WINDOW provider AS (PARTITION BY billing_provider_npi_num)
)
"""

PROVIDER_CUMULATIVE_PAID = f"""
SELECT * EXCLUDE (codes), (sum(num_records) OVER so_far)::BIGINT AS cumulative_records,
    sum(total_paid) OVER so_far AS cumulative_paid,
    list_unique(flatten(list(codes) OVER so_far))::BIGINT AS codes_so_far
FROM {_PROVIDER_MONTHS}
WINDOW so_far AS (PARTITION BY billing_provider_npi_num ORDER BY year, month)
"""

TOP_CODES_BY_YEAR = f"""
SELECT year, rank, hcpcs_code, num_records, paid AS total_paid,
    CASE WHEN year_paid > 0 THEN paid / year_paid END AS share
FROM (
    SELECT *, sum(paid) OVER (PARTITION BY year) AS year_paid,
        (row_number() OVER (
            PARTITION BY year ORDER BY round(paid, 2) DESC, hcpcs_code NULLS FIRST
        ))::INTEGER AS rank
    FROM (
        SELECT year, hcpcs_code, count(*) AS num_records, sum(amount) AS paid
        FROM {_PAYMENTS_WITH_AMOUNT} WHERE year IS NOT NULL GROUP BY year, hcpcs_code
    )
)
WHERE rank <= 10
"""

CODE_SEASONAL_CYCLE = f"""
SELECT hcpcs_code, month, count(*) AS month_count, avg(amount) AS avg_paid,
    avg(label) AS avg_log_actual,
    CASE WHEN min(code_mean) > 0 THEN avg(amount) / min(code_mean) END AS seasonal_index
FROM (
    SELECT *, avg(amount) OVER (PARTITION BY hcpcs_code) AS code_mean
    FROM {_PAYMENTS_WITH_AMOUNT} WHERE month BETWEEN 1 AND 12 AND hcpcs_code IS NOT NULL
)
GROUP BY hcpcs_code, month
"""

UNIT_PRICE_OUTLIERS = f"""
SELECT {COLUMNS}, paid_per_claim,
    avg(paid_per_claim) OVER code + 2 * stddev_samp(paid_per_claim) OVER code AS threshold
FROM {_BILLED_PAYMENTS} WINDOW code AS (PARTITION BY hcpcs_code)
QUALIFY paid_per_claim - threshold > 1e-6
"""

CODE_REGRESSIONS = f"""
SELECT hcpcs_code, count(*) AS num_records, regr_slope(label, ln(total_claims)) AS slope,
    regr_intercept(label, ln(total_claims)) AS intercept,
    CASE WHEN min(label) < max(label) THEN regr_r2(label, ln(total_claims)) END AS r2
FROM {_BILLED_PAYMENTS} GROUP BY hcpcs_code
HAVING count(*) >= 30 AND count(DISTINCT total_claims) > 1
"""

PROVIDER_EXPECTED_SPEND = f"""
SELECT *, CASE WHEN expected_paid >= 0.005 THEN total_paid / expected_paid END AS paid_ratio
FROM (
    SELECT billing_provider_npi_num, year, count(DISTINCT hcpcs_code) AS num_codes,
        sum(total_claims)::BIGINT AS total_claims, sum(amount) AS total_paid,
        sum(total_claims * price) AS expected_paid
    FROM (
        SELECT *, sum(amount) OVER code_year / sum(total_claims) OVER code_year AS price
        FROM {_BILLED_PAYMENTS} WHERE year IS NOT NULL AND billing_provider_npi_num IS NOT NULL
        WINDOW code_year AS (PARTITION BY hcpcs_code, year)
    )
    GROUP BY billing_provider_npi_num, year
)
"""

SPEND_GROWTH_DRIVERS = f"""
WITH totals AS (
    SELECT hcpcs_code, year, sum(total_claims) AS claims, sum(amount) AS paid
    FROM {_PAYMENTS_WITH_AMOUNT} WHERE year IS NOT NULL AND total_claims > 0 GROUP BY hcpcs_code, year
), paired AS (
    SELECT coalesce(b.year, a.year + 1) AS year, a.paid AS old_paid, b.paid AS new_paid,
        a.claims AS old_claims, b.claims AS new_claims, a.year + b.year IS NOT NULL AS continues
    FROM totals a FULL JOIN totals b
        ON a.hcpcs_code IS NOT DISTINCT FROM b.hcpcs_code AND a.year + 1 = b.year
), effects AS (
    SELECT year, sum(old_paid) AS prior_paid, sum(new_paid) AS total_paid,
        coalesce(sum(old_paid) FILTER (continues) * sum(new_claims - old_claims)
            / sum(old_claims) FILTER (continues), 0) AS volume_effect,
        coalesce(sum(new_claims * (new_paid / new_claims - old_paid / old_claims)), 0)
            AS price_effect,
        coalesce(sum(new_paid - old_paid), 0) AS continuing_change,
        coalesce(sum(new_paid) FILTER (NOT continues), 0) AS new_code_effect,
        coalesce(-sum(old_paid) FILTER (NOT continues), 0) AS dropped_code_effect
    FROM paired GROUP BY year
)
SELECT year, prior_paid, total_paid, volume_effect,
    continuing_change - volume_effect - price_effect AS mix_effect,
    price_effect, new_code_effect, dropped_code_effect
FROM effects WHERE prior_paid + total_paid IS NOT NULL
"""

MONTHLY_SPEND_FORECAST = f"""
WITH spending AS (
    SELECT hcpcs_code AS code, year * 12 + month - 1 AS time, sum(amount) AS paid
    FROM {_PAYMENTS_WITH_AMOUNT} WHERE year BETWEEN 2000 AND 2099 AND month BETWEEN 1 AND 12 GROUP BY ALL
), origins AS (
    SELECT code AS hcpcs_code,
        unnest(generate_series(min(time), (SELECT max(time) FROM spending))) AS origin
    FROM spending GROUP BY code
), series AS (
    SELECT hcpcs_code, origin,
        list_reverse_sort(list(coalesce(paid, 0)) OVER (months ROWS 11 PRECEDING)) AS recent,
        list(coalesce(paid, 0)) OVER (months ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS coming
    FROM origins LEFT JOIN spending ON hcpcs_code IS NOT DISTINCT FROM code AND origin = time
    WINDOW months AS (PARTITION BY hcpcs_code ORDER BY origin)
)
SELECT hcpcs_code, ((origin + step) // 12)::INTEGER AS year,
    ((origin + step) % 12 + 1)::INTEGER AS month, step::INTEGER AS horizon,
    coming[step] AS actual_paid,
    (list_sum(recent) - if(len(recent) >= 6, recent[1] - recent[2], 0)) / len(recent)
        AS forecast_paid
FROM series, range(1, 4) AS horizons (step)
"""
