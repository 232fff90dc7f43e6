"""Top-k selection and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from spendlab.functions.vectors import constant_array
from spendlab.operators.ranges import RangePartitioning
from spendlab.sources.workspace import materialize

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_OFFSET_BITS = 33

# For k up to this threshold, Spark applies the per-group limit before the shuffle automatically.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int = 10,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows in sort order, overall or per group, with their ``rank``.

    Each task emits only its local top ``k`` rows per group.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)

    if not within:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        df = rank_and_limit(df, *within, spark_partition_id())
    return rank_and_limit(df, *within)


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Globally sort a derived DataFrame and add each row's one-based ``position``.

    The rows are computed once and checkpointed. Each range partition is numbered independently,
    then offset by the sizes of the preceding partitions. Tied rows share a partition, so end
    ``order_by`` with a tie-breaker column.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumn("position", monotonically_increasing_id())
    )
    start = _range_offset(numbered, shiftright("position", _OFFSET_BITS).cast("int"))
    return numbered.withColumn("position", start + col("position") % 2**_OFFSET_BITS)


def sort_stored_table(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Like ``with_position``, for a stored table in ascending order, but without a checkpoint.

    Range boundaries and sizes come from scanning the table, so its rows are shuffled only once.
    """
    partitioning = RangePartitioning.of(df.select(struct(*order_by)))
    bucketed = df.withColumn("position", partitioning.number(struct(*order_by)))
    start = _range_offset(bucketed, col("position"))
    sorted_df = partitioning.deal(bucketed, "position").sortWithinPartitions(*order_by)
    return sorted_df.withColumn(
        "position", start + monotonically_increasing_id() % 2**_OFFSET_BITS
    )


def _range_offset(df: DataFrame, range_id: Column) -> Column:
    sizes = dict(df.groupBy(range_id).count().collect())
    starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    return constant_array(starts, "long")[range_id]
