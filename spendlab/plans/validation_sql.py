"""DuckDB reference queries that give the exact results of the solver-free ``validation`` jobs."""

from spendlab.plans.common_sql import PAYMENTS, R_SQUARED, SPLIT

_WITH_BASELINES = f"""
WITH guesses AS (
    SELECT side, label, coalesce(avg(label) FILTER (side = 'train') OVER (), 0) AS overall_mean,
        avg(label) FILTER (side = 'train') OVER (PARTITION BY hcpcs_code) AS code_mean
    FROM (SELECT *, {SPLIT} AS side FROM {PAYMENTS} WHERE reason IS NULL)
)"""

MEAN_BASELINES = _WITH_BASELINES + " UNION ALL ".join(f"""
    SELECT '{baseline}' AS model, (SELECT count(*) FROM guesses WHERE side = 'train') AS train_rows,
        count(*) AS test_rows, sqrt(avg(residual * residual)) AS rmse, {R_SQUARED} AS r2
    FROM (SELECT *, label - coalesce({baseline}, overall_mean) AS residual FROM guesses)
    WHERE side = 'test'
    """ for baseline in ("overall_mean", "code_mean"))
