"""Prefix matching implemented as a sort-merge range join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    inline,
    last,
    lit,
    sequence,
    struct,
    when,
)

from spendlab.operators.ranges import RangePartitioning

# UTF-8 never uses this byte, so a prefix followed by it sorts after all keys with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


def find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``point`` with a ``stack`` of its matching prefixes' values, shortest first.

    ``points`` has columns ``key`` and ``point``; ``prefixes`` has a unique ``key`` and a ``value``.
    Both may be of any size. They are scanned several times, so they should be materialized.

    Each prefix defines a key interval, and any two intervals are either nested or disjoint. A
    sweep over the sorted keys pushes a value at the start of its interval and pops it at the end.
    Keys are range-partitioned and swept in parallel, with each interval replicated to every
    range it overlaps.
    """
    binary_key = col("key").cast("binary")
    points = points.withColumn("key", binary_key)
    prefixes = prefixes.withColumn("key", binary_key)
    ranges = RangePartitioning.of(points.select("key").union(prefixes.select("key")))
    key = col("key")
    end_key = concat("key", lit(_MAX_KEY_SENTINEL))
    range_id = ranges.number(key)
    push_event = struct(key.alias("key"), lit(1).alias("step"))
    pop_event = struct(end_key.alias("key"), lit(-1).alias("step"))
    replicated = prefixes.withColumn(
        "range", explode(sequence(range_id, ranges.number(end_key)))
    )
    events = replicated.select("range", "value", inline(array(push_event, pop_event)))

    window = Window.partitionBy("range").orderBy("key", desc("step"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1

    push_depth = when(col("step") == 1, col("depth"))
    stack_values = [
        last(when(push_depth == level, col("value")), ignorenulls=True).over(
            running_window
        )
        for level in range(1, max_depth + 1)
    ]
    point_events = points.withColumns({"range": range_id, "step": lit(0)})
    return (
        ranges.deal(point_events.unionByName(events, allowMissingColumns=True), "range")
        .withColumn("depth", depth)
        .withColumn("stack", F.slice(array(*stack_values), 1, col("depth")))
        .filter("step = 0")
        .select("point", "stack")
    )
