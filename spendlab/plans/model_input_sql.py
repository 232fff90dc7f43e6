"""DuckDB reference queries that give the exact results of the jobs in ``model_input``."""

from spendlab.plans.common_sql import FEATURES, KEY, LINES, PAYMENTS, SPLIT

_NUMERIC_SLOTS = " UNION ALL ".join(
    f"SELECT {slot} AS slot, '{name}' AS feature, stddev_samp({name}) AS stddev FROM usable"
    for slot, name in enumerate(FEATURES)
)

_WITH_ENCODING = f"""
WITH known AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, hcpcs_code) - 1)::INTEGER AS code_index,
        hcpcs_code, count(*) AS num_records
    FROM provider_payments WHERE hcpcs_code IS NOT NULL GROUP BY hcpcs_code
), dictionary AS (
    SELECT * FROM known
    UNION ALL
    SELECT (SELECT count(*)::INTEGER FROM known), NULL, count(*)
    FROM provider_payments WHERE hcpcs_code IS NULL
), usable AS (
    SELECT *, 6 + coalesce(code_index, (SELECT max(code_index) FROM dictionary)) AS code_slot
    FROM {PAYMENTS} LEFT JOIN known USING (hcpcs_code) WHERE reason IS NULL
), lines AS (
    SELECT *, 6 + coalesce(code_index, (SELECT max(code_index) FROM dictionary)) AS code_slot
    FROM {LINES} LEFT JOIN known USING (hcpcs_code)
), indicators AS (
    SELECT 6 + code_index AS slot, coalesce('code:' || hcpcs_code, 'code_unknown') AS feature,
        (SELECT count(*) FROM usable WHERE code_slot = 6 + dictionary.code_index) AS ones,
        (SELECT count(*) FROM usable) AS n
    FROM dictionary
), slots AS (
    {_NUMERIC_SLOTS}
    UNION ALL
    SELECT slot, feature, CASE WHEN n > 1 THEN sqrt((ones - ones * ones / n) / (n - 1)) END
    FROM indicators
)"""


def _scaled(slot: int) -> str:
    stddev = f"(SELECT nullif(stddev, 0) FROM slots WHERE slot = {slot})"
    return f"coalesce({FEATURES[slot]} / {stddev}, 0)"


CODE_INDEX = f"{_WITH_ENCODING} SELECT * FROM dictionary"

FEATURE_SCALES = f"{_WITH_ENCODING} SELECT * FROM slots"

PREPARE_MODEL_INPUT = f"""{_WITH_ENCODING}
SELECT {KEY}, {SPLIT} AS side, label, {_scaled(0)} AS scaled_year, {_scaled(1)} AS scaled_month,
    {_scaled(2)} AS scaled_beneficiaries, {_scaled(3)} AS scaled_claims,
    {_scaled(4)} AS scaled_paid_per_claim, {_scaled(5)} AS scaled_paid_per_beneficiary,
    code_slot, coalesce(1 / nullif(stddev, 0), 0) AS code_value
FROM usable JOIN slots ON slot = code_slot
"""

ENCODE_DELIVERY_CODES = f"""{_WITH_ENCODING}
SELECT line_id, hcpcs_code, code_slot - 6 AS code_index,
    (SELECT count(*)::INTEGER FROM dictionary) AS width, lines.code_index IS NOT NULL AS code_known
FROM lines
"""

_NUMERIC_ENTRIES = " UNION ALL ".join(
    f"SELECT line_id, reason, {slot} AS slot, {name}::DOUBLE AS raw FROM lines"
    for slot, name in enumerate(FEATURES)
)

DELIVERY_FEATURE_SLOTS = f"""{_WITH_ENCODING}
SELECT line_id, slot, feature, raw / stddev AS value
FROM ({_NUMERIC_ENTRIES} UNION ALL SELECT line_id, reason, code_slot, 1 FROM lines)
JOIN slots USING (slot)
WHERE reason IS NULL AND raw <> 0 AND stddev > 0
"""
