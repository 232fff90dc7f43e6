"""Historical metrics per billing provider.

Rows are aggregated to one per provider and month before any window function runs, so even a
provider with a third of all rows does not skew the window partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, min_by, when

from spendlab.columns import CLAIMS, CODE, PAID, PERIOD, PROVIDER
from spendlab.functions.amounts import finite_or_null, is_finite
from spendlab.functions.metrics import SIGMAS, high_threshold, threshold_flag
from spendlab.functions.periods import period_id
from spendlab.operators.features import all_present, with_period
from spendlab.operators.joins import lookup_join
from spendlab.sources.workspace import materialize

_PROVIDER_MONTH = (PROVIDER, *PERIOD)
_HALF_CENT = 0.005


def provider_volume_anomalies(payments: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Flag months in which a provider's record count is unusually high relative to its history."""
    threshold = high_threshold("num_records", sigmas, Window.partitionBy(PROVIDER))
    return (
        _filter_valid_provider_months(payments)
        .groupBy(*_PROVIDER_MONTH)
        .agg(count("*").alias("num_records"))
        .withColumn("threshold", threshold)
        .withColumn("is_anomaly", threshold_flag(col("num_records"), col("threshold")))
    )


def provider_cumulative_paid(payments: DataFrame) -> DataFrame:
    """Return each provider's monthly and cumulative record counts and payments.

    Also includes a running distinct code count, which sums first occurrences to avoid holding a
    set of codes in memory.
    """
    valid_payments = _filter_valid_provider_months(payments)
    period = period_id(col("year"), col("month"))
    first_occurrences = (
        valid_payments.filter(isnotnull(CODE))
        .groupBy(PROVIDER, CODE)
        .agg(*(min_by(name, period).alias(name) for name in PERIOD))
        .select(*_PROVIDER_MONTH, lit(True).alias("new_code"))
    )
    records = valid_payments.select(*_PROVIDER_MONTH, lit(True).alias("record"), PAID)
    monthly_totals = (
        records.unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy(*_PROVIDER_MONTH)
        .agg(
            count("record").alias("num_records"),
            coalesce(F.sum(finite_or_null(col(PAID))), lit(0.0)).alias(PAID),
            count("new_code").alias("new_codes"),
        )
    )
    cumulative_window = Window.partitionBy(PROVIDER).orderBy(*PERIOD)
    return monthly_totals.select(
        *_PROVIDER_MONTH,
        "num_records",
        PAID,
        F.sum("num_records").over(cumulative_window).alias("cumulative_records"),
        F.sum(PAID).over(cumulative_window).alias("cumulative_paid"),
        F.sum("new_codes").over(cumulative_window).alias("codes_so_far"),
    )


def provider_expected_spend(payments: DataFrame) -> DataFrame:
    """Compare each provider's yearly payments with its claims priced at each code's average."""
    billed = with_period(payments).filter(
        all_present([PROVIDER, CODE, "year"]) & (col(CLAIMS) > 0) & is_finite(col(PAID))
    )
    sum_exprs = F.sum(CLAIMS).alias(CLAIMS), F.sum(PAID).alias(PAID)
    avg_prices = billed.groupBy(CODE, "year").agg(
        (F.sum(PAID) / F.sum(CLAIMS)).alias("price")
    )
    provider_code_totals = billed.groupBy(PROVIDER, CODE, "year").agg(*sum_exprs)
    expected = col("expected_paid")
    return (
        lookup_join(provider_code_totals, materialize(avg_prices), [CODE, "year"])
        .groupBy(PROVIDER, "year")
        .agg(
            count("*").alias("num_codes"),
            *sum_exprs,
            F.sum(col(CLAIMS) * col("price")).alias("expected_paid"),
        )
        .withColumn("paid_ratio", when(expected >= _HALF_CENT, col(PAID) / expected))
    )


def _filter_valid_provider_months(payments: DataFrame) -> DataFrame:
    return with_period(payments).filter(all_present(_PROVIDER_MONTH))
