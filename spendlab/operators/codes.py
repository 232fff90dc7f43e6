"""Spending per procedure code. Codes are matched exactly, and an empty string is a valid code."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    log,
    try_divide,
    var_pop,
    when,
)

from spendlab.columns import CLAIMS, CODE, LABEL, PAID
from spendlab.functions.amounts import is_finite, log_target, safe_ratio
from spendlab.functions.metrics import SIGMAS, exceeds_threshold, high_threshold, varies
from spendlab.operators.features import with_period
from spendlab.operators.joins import lookup_join
from spendlab.operators.ranking import top_k
from spendlab.sources.workspace import materialize

_PRICE_TOLERANCE = 1e-6


def top_codes_by_year(payments: DataFrame, k: int = 10) -> DataFrame:
    """Rank each year's top ``k`` codes by total paid, with their share of the year's spending."""
    code_totals = materialize(
        with_period(payments)
        .filter(isnotnull("year") & is_finite(col(PAID)))
        .groupBy("year", CODE)
        .agg(count("*").alias("num_records"), F.sum(PAID).alias(PAID))
    )
    year_totals = code_totals.groupBy("year").agg(F.sum(PAID).alias("year_paid"))
    # Round to cents so that floating-point summation order cannot decide a tie.
    top_codes = top_k(code_totals, [F.round(PAID, 2).desc(), CODE], k, within=["year"])
    share = safe_ratio(col(PAID), col("year_paid"), default=None).alias("share")
    return top_codes.join(year_totals, "year").select(
        "year", "rank", CODE, "num_records", PAID, share
    )


def code_seasonal_cycle(payments: DataFrame) -> DataFrame:
    """Compare each code's mean payment per calendar month with its mean over all months."""
    monthly_stats = (
        with_period(payments)
        .filter(col("month").between(1, 12) & isnotnull(CODE) & is_finite(col(PAID)))
        .groupBy(CODE, "month")
        .agg(
            count("*").alias("month_count"),
            avg(PAID).alias("avg_paid"),
            avg(log_target(col(PAID))).alias("avg_log_actual"),
            F.sum(PAID).alias(PAID),
        )
    )
    code_window = Window.partitionBy(CODE)
    code_mean = F.sum(PAID).over(code_window) / F.sum("month_count").over(code_window)
    seasonal_index = safe_ratio(col("avg_paid"), code_mean, default=None)
    return monthly_stats.withColumn("seasonal_index", seasonal_index).drop(PAID)


def unit_price_outliers(payments: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Return the records whose payment per claim exceeds their code's outlier threshold."""
    unit_prices = _filter_billed_payments(payments).withColumn(
        "paid_per_claim", try_divide(PAID, CLAIMS)
    )
    thresholds = unit_prices.groupBy(CODE).agg(
        high_threshold("paid_per_claim", sigmas).alias("threshold")
    )
    return lookup_join(unit_prices, materialize(thresholds), [CODE]).filter(
        exceeds_threshold(col("paid_per_claim"), col("threshold"), _PRICE_TOLERANCE)
    )


def code_regressions(payments: DataFrame, min_records: int = 30) -> DataFrame:
    """Regress log payment on log claims for each code with enough records and varying claims."""
    log_features = _filter_billed_payments(payments).withColumns(
        {"log_claims": log(CLAIMS), LABEL: log_target(col(PAID))}
    )
    covariance = covar_pop("log_claims", LABEL)
    slope = when(
        varies(LABEL), try_divide(covariance, var_pop("log_claims"))
    ).otherwise(0.0)
    r_squared = try_divide(slope * covariance, var_pop(LABEL))
    fits = log_features.groupBy(CODE).agg(
        count("*").alias("num_records"),
        slope.alias("slope"),
        (avg(LABEL) - slope * avg("log_claims")).alias("intercept"),
        when(varies(LABEL), r_squared).alias("r2"),
        varies(CLAIMS).alias("has_line"),
    )
    return fits.filter(col("has_line") & (col("num_records") >= min_records)).drop(
        "has_line"
    )


def _filter_billed_payments(payments: DataFrame) -> DataFrame:
    return payments.filter(isnotnull(CODE) & (col(CLAIMS) > 0) & is_finite(col(PAID)))
