"""Jobs that inspect, sample and export the payment extract."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendlab.columns import (
    PAYMENT_COLUMNS,
    PAYMENT_KEY,
    PERIOD,
    SOURCE_ROW,
    COLUMN_ALIASES,
)
from spendlab.functions.buckets import SEED
from spendlab.operators.features import engineer_features, with_period
from spendlab.operators.ranking import sort_stored_table
from spendlab.operators.sampling import (
    SAMPLE_FRACTION,
    TRAIN_FRACTION,
    count_rows_by_stage,
    sample_rows,
    split_rows,
)
from spendlab.sources.csv_files import export_rows
from spendlab.sources.mapping import MappedPath
from spendlab.sources.parquet import materialize_parquet
from spendlab.sources.tables import PAYMENTS
from spendlab.sources.workspace import output_path


def load_payments(
    spark: SparkSession, data_dir: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Validate the extract and select its six required columns under their aliases.

    ``columns`` maps aliases to source column names where those differ from the defaults.
    """
    payments = PAYMENTS.read(spark, MappedPath(data_dir, columns or {}))
    return payments.select(
        [col(column).alias(alias) for alias, column in COLUMN_ALIASES.items()]
    )


def preview_payments(
    spark: SparkSession, data_dir: str, num_rows: int = 5
) -> DataFrame:
    """Return up to ``num_rows`` rows, scanning only as many files as needed."""
    return PAYMENTS.read(spark, data_dir).limit(num_rows)


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the calendar, ratio and label columns to every payment."""
    return engineer_features(PAYMENTS.read(spark, data_dir))


def sample_payments(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Draw a seeded random sample for quick experiments."""
    return sample_rows(PAYMENTS.read(spark, data_dir), fraction, seed)


def random_split_payments(
    spark: SparkSession,
    data_dir: str,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Apply a seeded random train/test split. Duplicates may end up in different splits."""
    return split_rows(PAYMENTS.read(spark, data_dir), train_fraction, seed)


def sample_and_split(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample and split 80/20 by payment key hash, giving the same result on any cluster."""
    sample = sample_rows(
        PAYMENTS.read(spark, data_dir), fraction, seed, key=PAYMENT_KEY
    )
    return split_rows(sample, seed=seed, key=PAYMENT_KEY)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, usable and hash-sampled rows, and the rows in each train/test split."""
    return count_rows_by_stage(PAYMENTS.read(spark, data_dir))


def sorted_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the extract sorted by period with row positions. File names follow the sort order.

    Spark pads part numbers to five digits, so keep ``spark.sql.shuffle.partitions`` under 100,000.
    """
    payments = with_period(PAYMENTS.read_numbered(spark, data_dir))
    sort_cols = [*PERIOD, *PAYMENT_COLUMNS]
    sorted_df = sort_stored_table(payments, [*sort_cols, SOURCE_ROW]).select(
        "position", *sort_cols
    )
    return materialize_parquet(
        sorted_df, output_path(spark, data_dir, out_dir, "sorted_payments")
    )


def csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the full extract as CSV for external tools, and read it back losslessly."""
    path = output_path(spark, data_dir, out_dir, "csv_round_trip")
    return export_rows(PAYMENTS.read(spark, data_dir), path, single_file)
