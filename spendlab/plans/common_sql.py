"""DuckDB SQL fragments shared by the jobs' reference queries."""

KEY = (
    "billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month"
)
MEASURES = "total_unique_beneficiaries, total_claims, total_paid"
COLUMNS = f"{KEY}, {MEASURES}"
COLUMN_ORDER = ", ".join(f"{name} NULLS FIRST" for name in COLUMNS.split(", "))
TIME_ORDER = "year NULLS FIRST, month NULLS FIRST"
FEATURES = (
    "year",
    "month",
    "total_unique_beneficiaries",
    "total_claims",
    "paid_per_claim",
    "paid_per_beneficiary",
)


def bucket(salt: str) -> str:
    """Build the SQL expression for the hash bucket of a row's key, salted with ``salt``."""
    key_expr = " || '|' || ".join(f"coalesce({name}, '')" for name in KEY.split(", "))
    return f"(('0x' || substr(md5('42:{salt}:' || {key_expr}), 1, 8))::BIGINT % 10000)"


SPLIT = f"CASE WHEN {bucket('split')} < 8000 THEN 'train' ELSE 'test' END"


def null_safe_equals(columns: str, left: str, right: str) -> str:
    """Build a null-safe equality condition between two tables on the given columns."""
    names = columns.split(", ")
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )


def with_period_sql(table: str) -> str:
    """Build a subquery that adds ``year``, ``month``, the finite ``amount`` and ``label``."""
    return f"""(
        SELECT *, {_parse_integer_at(1, 4)} AS year, {_parse_integer_at(6, 2)} AS month,
            CASE WHEN isfinite(total_paid) THEN total_paid END AS amount,
            CASE WHEN isfinite(total_paid) THEN ln(1 + greatest(total_paid, 0)) END AS label
        FROM {table}
    )"""


def with_features_sql(table: str) -> str:
    """Extend ``with_period_sql`` with the two ratio features and a ``reason`` for unusable rows."""
    return f"""(
        SELECT *,
            CASE WHEN total_claims > 0 THEN amount / total_claims ELSE 0 END AS paid_per_claim,
            CASE WHEN total_unique_beneficiaries > 0 THEN amount / total_unique_beneficiaries
                ELSE 0 END AS paid_per_beneficiary,
            CASE WHEN year IS NULL OR month IS NULL THEN 'bad_period'
                WHEN total_unique_beneficiaries IS NULL OR total_claims IS NULL THEN 'missing_count'
                WHEN amount IS NULL THEN 'missing_amount' END AS reason
        FROM {with_period_sql(table)}
    )"""


def throughput_sql(table: str) -> str:
    """Build a subquery for record count, distinct providers and mean payment per claim month."""
    return f"""(
        SELECT year, month, count(*) AS num_records,
            count(DISTINCT billing_provider_npi_num) AS unique_providers, avg(amount) AS avg_paid
        FROM {with_period_sql(table)} GROUP BY year, month
    )"""


def _parse_integer_at(start: int, length: int) -> str:
    substring = f"substr(claim_from_month, {start}, {length})"
    return (
        rf"TRY_CAST(regexp_extract({substring}, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)"
    )


PAYMENTS = with_features_sql("provider_payments")
LINES = with_features_sql("(SELECT DISTINCT * FROM payment_deliveries)")

LATEST_LINES = f"""(
    SELECT * FROM payment_deliveries
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY sent_at DESC, line_id DESC) = 1
)"""

SCORED_ENTRIES = f"""(
    SELECT *, label - prediction AS residual FROM {with_period_sql("prediction_log")}
    WHERE amount IS NOT NULL AND isfinite(prediction)
)"""

IS_ANOMALY = """coalesce(
    num_records > avg(num_records) OVER () + 2 * stddev_samp(num_records) OVER (), false
)::INTEGER"""

R_SQUARED = """CASE WHEN min(label) < max(label)
    THEN 1 - avg(residual * residual) / var_pop(label) END"""
