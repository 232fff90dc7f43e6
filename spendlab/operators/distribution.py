"""Exact running totals and order statistics that never sort a whole group in one task.

Both split the values into range buckets of similar size, aggregate each bucket, and sort only
within a bucket. The cut points are sampled; they affect load balancing but not the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, when

from spendlab.functions.buckets import SEED, row_salt
from spendlab.operators.joins import lookup_join, get_shuffle_partitions
from spendlab.sources.workspace import materialize

_CUT_POINT_SAMPLE = 0.01
_MIN_RANGES = 128
_RANGES_PER_TASK = 4


def running_total(
    df: DataFrame, sort_key: Column, terms: Mapping[str, Column]
) -> DataFrame:
    """Add the cumulative sum of each term over all rows whose ``sort_key`` is at most this row's.

    ``sort_key`` must be a finite number and the terms must not be null. Ties get the same totals.
    """
    bucketed = _with_range_bucket(df.withColumn("_order", sort_key), "_order")
    is_tie = col("_range") % 2 == 1

    # A single-value bucket needs no sorting: all its rows get the cumulative total including that
    # bucket. They can therefore be salted, which avoids skew from a very frequent value.
    sums = bucketed.groupBy("_range").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    bucket_window = Window.orderBy("_range")
    offsets = sums.withColumns(
        {
            n: _sum_preceding(n, bucket_window) + when(is_tie, col(n)).otherwise(0)
            for n in terms
        }
    )
    salted = lookup_join(bucketed, materialize(offsets), ["_range"], "left").withColumn(
        "_salt", when(is_tie, row_salt(df.schema, _num_range_buckets(df)))
    )
    local_window = Window.partitionBy("_range", "_salt").orderBy("_order")
    totals = {
        name: col(name) + when(is_tie, 0).otherwise(F.sum(term).over(local_window))
        for name, term in terms.items()
    }
    return salted.withColumns(totals).select(*df.columns, *terms)


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions_fn: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Select each group's finite values at the given positions in ascending order.

    ``positions_fn`` maps the group's size to named zero-based positions. The result has one row per
    group: the keys, ``num_records`` and a column for each name. Only the few buckets that contain a
    target position are shuffled, pre-aggregated to a count per distinct value.
    """
    target_positions = positions_fn(col("num_records"))
    matches = {
        name: position.between(col("_start"), col("_start") + col("count") - 1)
        for name, position in target_positions.items()
    }

    bucketed = _with_range_bucket(df.select(*keys, value_col), value_col)
    group_window = Window.partitionBy(*keys)
    bucket_counts = (
        bucketed.groupBy(*keys, "_range")
        .count()
        .withColumn("num_records", F.sum("count").over(group_window))
        .withColumn("_start", _sum_preceding("count", group_window.orderBy("_range")))
    )
    target_buckets = materialize(
        bucket_counts.filter(reduce(or_, matches.values())).drop("count")
    )

    local_window = Window.partitionBy(*keys, "_range").orderBy(value_col)
    return (
        lookup_join(bucketed, target_buckets, [*keys, "_range"])
        .groupBy(*target_buckets.columns, value_col)
        .count()
        .withColumn("_start", col("_start") + _sum_preceding("count", local_window))
        .groupBy(*keys, "num_records")
        .agg(
            *(
                F.max(when(cond, col(value_col))).alias(name)
                for name, cond in matches.items()
            )
        )
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``num_records`` and named quantiles, using linear interpolation."""

    def bounding_positions(group_size: Column) -> dict[str, Column]:
        return {
            f"{name}_{bound}": round_fn((group_size - 1) * probability)
            for name, probability in probabilities.items()
            for bound, round_fn in (("low", floor), ("high", ceil))
        }

    def interpolate(name: str, probability: float) -> Column:
        low = col(f"{name}_low")
        high = col(f"{name}_high")
        weight = (col("num_records") - 1) * probability % 1
        return (low + weight * (high - low)).alias(name)

    return order_statistics(df, keys, value_col, bounding_positions).select(
        *keys,
        "num_records",
        *(interpolate(name, p) for name, p in probabilities.items()),
    )


def _with_range_bucket(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``_range``, a bucket ID ordered by value: odd at a cut point, even between two."""
    num_buckets = _num_range_buckets(df)
    # Adding 0.0 normalizes -0.0 to 0.0; Bucketizer would otherwise treat them as distinct.
    normalized = df.withColumn("_value", col(value_col) + 0.0)
    cut_points = normalized.sample(_CUT_POINT_SAMPLE, SEED).approxQuantile(
        "_value", [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    )
    splits = [-math.inf]
    for cut_point in cut_points or [0.0]:
        next_float = math.nextafter(cut_point, math.inf)
        if splits[-1] < cut_point and next_float < math.inf:
            splits += [cut_point, next_float]
    bucketizer = Bucketizer(
        splits=[*splits, math.inf], inputCol="_value", outputCol="_range"
    )
    # Clear the metadata, which holds a label per bucket and would be serialized with every task.
    bucket_id = col("_range").cast("int").alias("_range", metadata={})
    return bucketizer.transform(normalized).select(*df.columns, bucket_id)


def _num_range_buckets(df: DataFrame) -> int:
    return max(_MIN_RANGES, _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession))


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding), lit(0))
