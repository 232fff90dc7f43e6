"""Dashboard reports that do not require a model, each exported as a single sorted CSV file."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spendlab.columns import PAYMENT_KEY, PERIOD
from spendlab.functions.metrics import SIGMAS
from spendlab.operators import volume
from spendlab.operators.features import usable_features
from spendlab.operators.sampling import filter_split, split_rows
from spendlab.sources.csv_files import export_report
from spendlab.sources.tables import PAYMENTS
from spendlab.sources.workspace import output_path


class VolumeReport(NamedTuple):
    """A report definition: monthly rollup transform, sort columns and record count column."""

    derive: Callable[..., DataFrame]
    order: tuple[str, ...] = PERIOD
    records: str = "num_records"

    def write(self, rollup_df: DataFrame, path: str, **options: float) -> DataFrame:
        """Export the report as CSV and read it back."""
        return export_report(self.derive(rollup_df, **options), path, self.order)


VOLUME_REPORTS = {
    "monthly_volume": VolumeReport(volume.monthly_volume),
    "monthly_throughput": VolumeReport(volume.monthly_throughput),
    "volume_anomalies": VolumeReport(volume.volume_anomalies),
    "cumulative_volume": VolumeReport(volume.cumulative_volume),
    "annual_volume": VolumeReport(volume.annual_volume, ("year",)),
    "seasonal_cycle": VolumeReport(volume.seasonal_cycle, ("month",), "month_count"),
}


def monthly_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the number of payment records per claim month."""
    return _export(spark, data_dir, out_dir, "monthly_volume")


def monthly_throughput(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export record count, distinct billing providers and mean payment per claim month."""
    return _export(spark, data_dir, out_dir, "monthly_throughput")


def volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sigmas: float = SIGMAS,
) -> DataFrame:
    """Export all claim months, flagging those with unusually high record counts."""
    return _export(spark, data_dir, out_dir, "volume_anomalies", sigmas=sigmas)


def cumulative_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the monthly throughput with a running record count to show data growth."""
    return _export(spark, data_dir, out_dir, "cumulative_volume")


def annual_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export record count, total payment and mean payment per claim year."""
    return _export(spark, data_dir, out_dir, "annual_volume")


def seasonal_cycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export mean payments per calendar month across all years."""
    return _export(spark, data_dir, out_dir, "seasonal_cycle")


def holdout_seasonal_cycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the test set's seasonal cycle for comparison with the models' test reports."""
    split_df = split_rows(
        usable_features(PAYMENTS.read(spark, data_dir)), key=PAYMENT_KEY
    )
    rollup_df = volume.monthly_rollup(filter_split(split_df, "test"))
    path = output_path(spark, data_dir, out_dir, "holdout_seasonal_cycle")
    return VOLUME_REPORTS["seasonal_cycle"].write(rollup_df, path)


def _export(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str, **options: float
) -> DataFrame:
    rollup_df = volume.monthly_rollup(PAYMENTS.read(spark, data_dir))
    path = output_path(spark, data_dir, out_dir, name)
    return VOLUME_REPORTS[name].write(rollup_df, path, **options)
