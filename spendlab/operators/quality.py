"""Data quality checks for missing values, invalid values and duplicate payment records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, trim, when

from spendlab.columns import (
    BENEFICIARIES,
    CLAIMS,
    CODE,
    PAID,
    PAYMENT_COLUMNS,
    PAYMENT_KEY,
    PERIOD,
    PROVIDER,
)
from spendlab.functions.amounts import finite_or_null, is_finite
from spendlab.operators.features import all_present, is_usable, with_period


def monthly_data_quality(payments: DataFrame) -> DataFrame:
    """Count data quality issues by type and claim month. A row may count under several types."""
    checks = {
        "missing_provider": _is_blank(PROVIDER),
        "missing_code": _is_blank(CODE),
        "missing_count": ~all_present([BENEFICIARIES, CLAIMS]),
        "nonpositive_count": least(BENEFICIARIES, CLAIMS) <= 0,
        "missing_paid": ~is_finite(col(PAID)),
        "negative_paid": finite_or_null(col(PAID)) < 0,
        "usable_records": is_usable(),
    }
    copies = col("copies")
    return (
        with_period(_count_duplicates(payments))
        .groupBy(*PERIOD)
        .agg(
            F.sum(copies).alias("num_records"),
            *(
                F.sum(when(check, copies).otherwise(0)).alias(name)
                for name, check in checks.items()
            ),
            F.sum(copies - 1).alias("surplus_copies"),
        )
    )


def repeated_keys(payments: DataFrame) -> DataFrame:
    """Return duplicate payment keys. A ``num_versions`` of 1 means the rows are exact duplicates."""
    amount = finite_or_null(col(PAID))
    return (
        _count_duplicates(payments)
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.sum("copies").alias("num_records"),
            count("*").alias("num_versions"),
            F.min(amount).alias("min_paid"),
            F.max(amount).alias("max_paid"),
        )
        .filter(col("num_records") > 1)
    )


def _count_duplicates(payments: DataFrame) -> DataFrame:
    return payments.groupBy(*PAYMENT_COLUMNS).agg(count("*").alias("copies"))


def _is_blank(column: str) -> Column:
    return coalesce(trim(column), lit("")) == ""
