"""DuckDB reference queries that give the exact results of the jobs in ``monitoring``."""

from spendlab.plans.common_sql import R_SQUARED, SCORED_ENTRIES, null_safe_equals

RUN_SCORECARD = f"""
WITH entries AS (
    SELECT run_id, count(*) AS num_entries FROM prediction_log GROUP BY run_id
), accuracy AS (
    SELECT run_id, count(*) AS scored, sqrt(avg(residual * residual)) AS rmse, {R_SQUARED} AS r2
    FROM {SCORED_ENTRIES} GROUP BY run_id
)
SELECT ids.run_id, model, training_time_seconds, notes, coalesce(scored, 0) AS num_scored,
    coalesce(num_entries, 0) - coalesce(scored, 0) AS num_skipped, rmse, r2
FROM (SELECT run_id FROM entries UNION SELECT run_id FROM model_runs) AS ids
LEFT JOIN model_runs ON {null_safe_equals("run_id", "ids", "model_runs")}
LEFT JOIN entries ON {null_safe_equals("run_id", "ids", "entries")}
LEFT JOIN accuracy ON {null_safe_equals("run_id", "ids", "accuracy")}
"""

RUN_MONTHLY_ERROR = f"""
SELECT run_id, year, month, count(*) AS num_records, avg(label) AS avg_actual,
    avg(prediction) AS avg_predicted,
    100 * (avg(prediction) - avg(label)) / nullif(avg(label), 0) AS error_pct
FROM {SCORED_ENTRIES} GROUP BY run_id, year, month
"""

RESIDUAL_HISTOGRAM = f"""
SELECT run_id, least(greatest(floor(residual / 0.25), -40), 39)::INTEGER AS bin,
    count(*) AS num_records, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM {SCORED_ENTRIES} GROUP BY run_id, bin
"""

RESIDUAL_BOXPLOT = f"""
SELECT run_id, year, count(*) AS num_records, q1, median, q3,
    min(residual) FILTER (inside) AS whisker_low, max(residual) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS num_outliers
FROM (
    SELECT *, residual BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM (
        SELECT run_id, year, residual, quantile_cont(residual, 0.25) OVER box AS q1,
            quantile_cont(residual, 0.5) OVER box AS median,
            quantile_cont(residual, 0.75) OVER box AS q3
        FROM {SCORED_ENTRIES} WINDOW box AS (PARTITION BY run_id, year)
    )
)
GROUP BY run_id, year, q1, median, q3
"""

RESIDUAL_BY_DECILE = f"""
SELECT run_id, (1 + 10 * smaller // size)::INTEGER AS decile, count(*) AS num_records,
    avg(prediction) AS avg_predicted, avg(residual) AS avg_residual,
    stddev_samp(residual) AS stddev_residual
FROM (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY prediction) - 1 AS smaller,
        count(*) OVER (PARTITION BY run_id) AS size
    FROM {SCORED_ENTRIES}
)
GROUP BY run_id, decile
"""

RESIDUAL_OUTLIERS = f"""
SELECT prediction_id, run_id, billing_provider_npi_num, hcpcs_code, claim_from_month, total_paid,
    residual, avg(residual) OVER run + 2 * stddev_samp(residual) OVER run AS threshold
FROM {SCORED_ENTRIES} WINDOW run AS (PARTITION BY run_id)
QUALIFY residual - threshold > 1e-9
"""

WORST_CODES_BY_RUN = f"""
SELECT run_id,
    (row_number() OVER (
        PARTITION BY run_id ORDER BY round(squared_error, 6) DESC, hcpcs_code NULLS FIRST
    ))::INTEGER AS rank,
    hcpcs_code, num_records, squared_error, sqrt(squared_error / num_records) AS rmse, avg_residual
FROM (
    SELECT run_id, hcpcs_code, count(*) AS num_records, sum(residual * residual) AS squared_error,
        avg(residual) AS avg_residual
    FROM {SCORED_ENTRIES} GROUP BY run_id, hcpcs_code
)
QUALIFY rank <= 10
"""
