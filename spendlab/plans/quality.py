"""Data quality and profiling jobs to run on the extract before downstream processing."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendlab.columns import LABEL, NUMERIC_FEATURES, PAID, PAYMENT_COLUMNS, PERIOD
from spendlab.functions.amounts import finite_or_null
from spendlab.models.moments import collect_overall_moments
from spendlab.operators import profiling, quality
from spendlab.operators.features import (
    engineer_features,
    is_usable,
    rejection_reason,
    usable_features,
    with_period,
)
from spendlab.sources.csv_files import export_report
from spendlab.sources.parquet import materialize_parquet
from spendlab.sources.tables import PAYMENTS, inline_table
from spendlab.sources.workspace import output_path


def quarantine_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that the models cannot use, and return them with rejection reasons.

    Writes the ``accepted`` and ``rejected`` tables; each input row goes to exactly one of them.
    """
    payments = with_period(PAYMENTS.read(spark, data_dir))
    path = output_path(spark, data_dir, out_dir, "quarantine_payments")
    materialize_parquet(
        payments.filter(is_usable()).select(*PAYMENT_COLUMNS), f"{path}/accepted"
    )
    rejected = payments.filter(~is_usable()).withColumn("reason", rejection_reason())
    return materialize_parquet(
        rejected.select(*PAYMENT_COLUMNS, "reason"), f"{path}/rejected"
    )


def monthly_data_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export counts of incomplete, invalid and duplicate records per claim month."""
    report = quality.monthly_data_quality(PAYMENTS.read(spark, data_dir))
    path = output_path(spark, data_dir, out_dir, "monthly_data_quality")
    return export_report(report, path, PERIOD)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payment keys, which inflate counts and totals."""
    return quality.repeated_keys(PAYMENTS.read(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric features, the paid amount and the label over all rows."""
    features = engineer_features(PAYMENTS.read(spark, data_dir)).withColumn(
        PAID, finite_or_null(col(PAID))
    )
    return profiling.numeric_profile(features, [*NUMERIC_FEATURES, PAID, LABEL])


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label over usable rows."""
    variables = [*NUMERIC_FEATURES, LABEL]
    moments = collect_overall_moments(
        usable_features(PAYMENTS.read(spark, data_dir)), variables
    )
    pairs = [
        (a, b, moments.count, moments.correlation(i, j)) if moments else (a, b, 0, None)
        for (i, a), (j, b) in combinations(enumerate(variables), 2)
    ]
    schema = "variable_a string, variable_b string, num_rows long, correlation double"
    return inline_table(spark, pairs, schema)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, bins: int = 32
) -> DataFrame:
    """Estimate cut points for equal-frequency binning of each long-tailed feature."""
    usable = usable_features(PAYMENTS.read(spark, data_dir))
    return profiling.approx_cut_points(usable, NUMERIC_FEATURES, bins)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, rsd: float = 0.035
) -> DataFrame:
    """Estimate distinct counts of providers, codes, month strings and payment keys in one pass."""
    return profiling.approx_distinct_counts(PAYMENTS.read(spark, data_dir), rsd)


def approx_monthly_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active and cumulative distinct billing provider counts per claim month."""
    return profiling.approx_monthly_providers(PAYMENTS.read(spark, data_dir))
