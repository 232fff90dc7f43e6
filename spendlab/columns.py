"""Column names shared across modules."""

PROVIDER = "billing_provider_npi_num"
SERVICING_PROVIDER = "servicing_provider_npi_num"
CODE = "hcpcs_code"
CLAIM_MONTH = "claim_from_month"
BENEFICIARIES = "total_unique_beneficiaries"
CLAIMS = "total_claims"
PAID = "total_paid"

# These four string columns form a payment's composite key. Uniqueness is not enforced.
PAYMENT_KEY = (PROVIDER, SERVICING_PROVIDER, CODE, CLAIM_MONTH)
MEASURE_COLUMNS = (BENEFICIARIES, CLAIMS, PAID)
PAYMENT_COLUMNS = PAYMENT_KEY + MEASURE_COLUMNS

# Maps each alias to its column in the published extract. An extract with different column names
# only needs these six; mapping the servicing provider is optional.
COLUMN_ALIASES = {
    "provider_id": PROVIDER,
    "procedure_code": CODE,
    "claim_month": CLAIM_MONTH,
    "beneficiaries": BENEFICIARIES,
    "claim_count": CLAIMS,
    "paid": PAID,
}
OPTIONAL_COLUMN_ALIASES = {"servicing_provider_id": SERVICING_PROVIDER}

# Hash of a row's file name and offset. Distinguishes duplicate rows regardless of input splits.
SOURCE_ROW = "source_row"
# Hash of a row's values and source row, used for random sampling in the tree models.
ROW_ID = "row_id"

PERIOD = ("year", "month")
CODE_INDEX = "code_index"
LABEL = "label"
PREDICTION = "prediction"

# Model features, in vector order. The two ratios are derived from the target, so they explain a
# payment well but can't forecast one (target leakage); the leak-free set excludes them.
LEAK_FREE_FEATURES = (*PERIOD, BENEFICIARIES, CLAIMS)
NUMERIC_FEATURES = (*LEAK_FREE_FEATURES, "paid_per_claim", "paid_per_beneficiary")

# Short names for the numeric features, used in wide-format columns such as coef_claims.
SHORT_FEATURE_NAMES = (
    *PERIOD,
    "beneficiaries",
    "claims",
    "paid_per_claim",
    "paid_per_beneficiary",
)
