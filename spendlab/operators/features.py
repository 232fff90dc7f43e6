"""Calendar, ratio and label columns shared by reports and models."""

from collections.abc import Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from spendlab.columns import (
    BENEFICIARIES,
    CLAIM_MONTH,
    CLAIMS,
    MEASURE_COLUMNS,
    LABEL,
    PAID,
    PERIOD,
)
from spendlab.functions.amounts import (
    clamp_min,
    finite_or_null,
    is_finite,
    log_target,
    safe_ratio,
)
from spendlab.functions.periods import split_period


def with_period(df: DataFrame) -> DataFrame:
    """Add the claim's ``year`` and ``month``."""
    return df.withColumns(_period_columns())


def engineer_features(payments: DataFrame) -> DataFrame:
    """Add period, ratios, clamped amount and label, keeping every row.

    The ratios use the unclamped amount, so a reversal makes them negative.
    """
    return payments.withColumns(_period_columns() | _amount_columns())


def with_amount_features(df: DataFrame) -> DataFrame:
    """Add the ratios, clamped amount and label, all derived from the three measure columns."""
    return df.withColumns(_amount_columns())


def compact_columns(columns: Sequence[str]) -> list[str]:
    """Return ``columns`` plus the measures, minus those ``with_amount_features`` can recompute."""
    return [
        name
        for name in dict.fromkeys([*columns, *MEASURE_COLUMNS])
        if name not in _amount_columns()
    ]


def all_present(columns: Sequence[str]) -> Column:
    """Check whether all the columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def is_usable() -> Column:
    """Check whether a row has every feature and a label. Requires the period columns."""
    return reduce(and_, _validity_checks().values())


def rejection_reason() -> Column:
    """Return the name of the first ``is_usable`` check that a row fails, or null if all pass."""
    return coalesce(
        *(when(~check, reason) for reason, check in _validity_checks().items())
    )


def drop_invalid(features: DataFrame) -> DataFrame:
    """Drop the rows that are not valid for model training."""
    return features.filter(is_usable())


def usable_features(payments: DataFrame) -> DataFrame:
    """Derive the features and drop invalid rows."""
    return drop_invalid(engineer_features(payments))


# Nearly every job needs these expressions, and building them takes hundreds of calls to the JVM.
@cache
def _period_columns() -> dict[str, Column]:
    return split_period(col(CLAIM_MONTH))


@cache
def _amount_columns() -> dict[str, Column]:
    amount = finite_or_null(col(PAID))
    return {
        "paid_per_claim": safe_ratio(amount, col(CLAIMS)),
        "paid_per_beneficiary": safe_ratio(amount, col(BENEFICIARIES)),
        "paid_clamped": clamp_min(amount),
        LABEL: log_target(amount),
    }


@cache
def _validity_checks() -> dict[str, Column]:
    return {
        "bad_period": all_present(PERIOD),
        "missing_count": all_present([BENEFICIARIES, CLAIMS]),
        "missing_amount": is_finite(col(PAID)),
    }
