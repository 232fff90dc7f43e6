"""Volume and seasonality reports, all derived from one monthly rollup.

Periods are parsed from six characters, which bounds the rollup's size for any input and makes
unpartitioned windows safe. Spark prunes the rollup columns that a report doesn't use.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide

from spendlab.columns import PAID, PERIOD, PROVIDER
from spendlab.functions.amounts import finite_or_null, log_target
from spendlab.functions.metrics import SIGMAS, high_threshold, threshold_flag
from spendlab.operators.features import with_period


def monthly_rollup(payments: DataFrame) -> DataFrame:
    """Aggregate record counts, distinct providers and finite amounts by claim month."""
    amount = finite_or_null(col(PAID))
    return (
        with_period(payments)
        .groupBy(*PERIOD)
        .agg(
            count("*").alias("num_records"),
            count_distinct(PROVIDER).alias("unique_providers"),
            count(amount).alias("num_amounts"),
            F.sum(amount).alias("sum_paid"),
            F.sum(log_target(amount)).alias("sum_label"),
        )
    )


def monthly_volume(rollup: DataFrame) -> DataFrame:
    """Return the record count per month. This counts rows, not claims."""
    return rollup.select(*PERIOD, "num_records")


def monthly_throughput(rollup: DataFrame) -> DataFrame:
    """Return the record count, distinct provider count and mean payment per month."""
    avg_paid = try_divide("sum_paid", "num_amounts").alias("avg_paid")
    return rollup.select(*PERIOD, "num_records", "unique_providers", avg_paid)


def volume_anomalies(rollup: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Return the monthly throughput with unusually high-volume months flagged."""
    return flag_high_volume(monthly_throughput(rollup), sigmas)


def flag_high_volume(monthly_counts: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Add ``is_anomaly``: 1 if ``num_records`` exceeds ``mean + sigmas * stddev``."""
    threshold = high_threshold("num_records", sigmas, Window.partitionBy())
    return monthly_counts.withColumn(
        "is_anomaly", threshold_flag(col("num_records"), threshold)
    )


def cumulative_volume(rollup: DataFrame) -> DataFrame:
    """Return the monthly throughput with a running total of records."""
    running_total = F.sum("num_records").over(Window.orderBy(*PERIOD))
    return monthly_throughput(rollup).withColumn("cumulative_records", running_total)


def annual_volume(rollup: DataFrame) -> DataFrame:
    """Return the record count, total payment and mean payment per year."""
    return rollup.groupBy("year").agg(
        F.sum("num_records").alias("num_records"),
        F.sum("sum_paid").alias("total_paid"),
        _mean_per_amount("sum_paid").alias("avg_paid"),
    )


def seasonal_cycle(rollup: DataFrame) -> DataFrame:
    """Return the mean payment, mean label and record count per calendar month across all years."""
    return rollup.groupBy("month").agg(
        _mean_per_amount("sum_paid").alias("avg_paid"),
        _mean_per_amount("sum_label").alias("avg_log_actual"),
        F.sum("num_records").alias("month_count"),
    )


def _mean_per_amount(sum_col: str) -> Column:
    return try_divide(F.sum(sum_col), F.sum("num_amounts"))
