"""Copies of payment data partitioned by claim month to enable partition pruning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spendlab.columns import CLAIM_MONTH
from spendlab.functions.periods import period_id, split_period
from spendlab.sources.versioned import VersionedTable

_PARTITION_COLUMN = "claim_period"


def claim_period() -> Column:
    """Return a non-null numeric period ID for a row's claim year and month."""
    return period_id(**split_period(col(CLAIM_MONTH)))


def list_periods(df: DataFrame) -> list[int]:
    """Collect the distinct period IDs. The six-character format bounds their cardinality."""
    return [period for (period,) in df.select(claim_period()).distinct().collect()]


def get_or_create_monthly_copy(
    df: DataFrame, path: str, sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Read the month-partitioned copy at ``path``, creating it from ``df`` if it is missing."""
    table = VersionedTable(df.sparkSession, path)
    if not table.exists():
        # Rebalancing writes one file per small month and splits large months across tasks.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, claim_period()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        table.replace(
            rebalanced_df.sortWithinPartitions(_PARTITION_COLUMN, *sort_cols),
            partition_by=_PARTITION_COLUMN,
        )
    return table.read()


def filter_periods(partitioned_df: DataFrame, periods: list[int]) -> DataFrame:
    """Filter a month-partitioned copy to the given periods and drop the partition column."""
    return partitioned_df.filter(col(_PARTITION_COLUMN).isin(periods)).drop(
        _PARTITION_COLUMN
    )
