"""Spending analysis jobs by record, provider, procedure code and time period."""

from pyspark.sql import DataFrame, SparkSession

from spendlab.columns import PAID, PAYMENT_KEY, SOURCE_ROW
from spendlab.functions.metrics import SIGMAS
from spendlab.operators import codes, providers, records, trends
from spendlab.sources.tables import PAYMENTS


def top_payments(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank the top ``k`` payments by amount, and by absolute amount to include large reversals."""
    return records.top_payments(PAYMENTS.read(spark, data_dir), k)


def running_paid_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running total in descending order of amount to show spending concentration."""
    payments = PAYMENTS.read_numbered(spark, data_dir).select(
        *PAYMENT_KEY, PAID, SOURCE_ROW
    )
    return records.running_paid_total(payments).drop(SOURCE_ROW)


def provider_volume_anomalies(
    spark: SparkSession, data_dir: str, sigmas: float = SIGMAS
) -> DataFrame:
    """Flag months with unusually high record counts relative to the billing provider's own mean."""
    return providers.provider_volume_anomalies(PAYMENTS.read(spark, data_dir), sigmas)


def provider_cumulative_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each billing provider's cumulative record count, paid amount and distinct codes."""
    return providers.provider_cumulative_paid(PAYMENTS.read(spark, data_dir))


def provider_expected_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's yearly payments with its expected spend at average code prices."""
    return providers.provider_expected_spend(PAYMENTS.read(spark, data_dir))


def top_codes_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each year's top ``k`` procedure codes by total spending."""
    return codes.top_codes_by_year(PAYMENTS.read(spark, data_dir), k)


def code_seasonal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each procedure code's monthly seasonal index relative to its overall mean payment."""
    return codes.code_seasonal_cycle(PAYMENTS.read(spark, data_dir))


def unit_price_outliers(
    spark: SparkSession, data_dir: str, sigmas: float = SIGMAS
) -> DataFrame:
    """Return records with an unusually high payment per claim for their procedure code."""
    return codes.unit_price_outliers(PAYMENTS.read(spark, data_dir), sigmas)


def code_regressions(
    spark: SparkSession, data_dir: str, min_records: int = 30
) -> DataFrame:
    """Fit a linear regression of log payment on log claim count for each procedure code."""
    return codes.code_regressions(PAYMENTS.read(spark, data_dir), min_records)


def spend_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly spend growth into volume, mix, price, new-code and dropped-code effects."""
    return trends.decompose_spend_growth(PAYMENTS.read(spark, data_dir))


def monthly_spend_forecast(
    spark: SparkSession, data_dir: str, horizons: int = 3
) -> DataFrame:
    """Forecast each code's monthly spend from prior months only, with actuals for backtesting."""
    return trends.forecast_spend(PAYMENTS.read(spark, data_dir), horizons)
