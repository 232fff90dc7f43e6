"""DataFrame utilities shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from spendlab.llm.batches import bounded_slices

_COUNTERS_PER_SHARD = 1 << 16
_SHARD_SCHEMA = "first long, counters binary"


def wrap_input_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Select working columns, nesting the input columns in a struct to avoid name collisions."""
    return df.select(
        struct("*").alias("input"), *(c.alias(n) for n, c in columns.items())
    )


def restore_input_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse ``wrap_input_columns``. Result columns replace input columns of the same name."""
    names = [
        name
        for name in df.schema["input"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("input")[name].alias(name) for name in names), *result_cols)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size object with its class definition, which executors may not have."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    """Unpickles to the wrapped object. Broadcasts use plain pickle, which omits class code."""

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def aggregate_text_counters(
    docs: DataFrame,
    num_counters: int,
    update_fn: Callable[[np.ndarray, pa.Array], None],
) -> np.ndarray:
    """Sum an array of counters over all texts; ``update_fn`` adds one batch to it in place.

    Each task accumulates one array, and the arrays are summed by shard on the executors. Only the
    final totals are collected to the driver, regardless of the number of tasks.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(num_counters, np.int64)
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                update_fn(counters, batch["text"][row_slice])
        yield from _to_shards(counters)

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _to_shards(_from_shards(batches, num_counters))

    shards = docs.select(col("text").alias("text")).mapInArrow(
        count_partition, _SHARD_SCHEMA
    )
    totals = shards.repartition("first").mapInArrow(merge_shards, _SHARD_SCHEMA)
    return _from_shards(totals.toArrow().to_batches(), num_counters)


def _to_shards(counters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero shards, each downcast to the smallest integer type that fits it."""
    for offset in range(0, len(counters), _COUNTERS_PER_SHARD):
        shard = counters[offset : offset + _COUNTERS_PER_SHARD]
        if shard.any():
            downcast = shard.astype(np.min_scalar_type(-np.abs(shard).max() - 1))
            yield pa.record_batch({"first": [offset], "counters": [downcast.tobytes()]})


def _from_shards(batches: Iterator[pa.RecordBatch], num_counters: int) -> np.ndarray:
    counters = np.zeros(num_counters, np.int64)
    for batch in batches:
        for offset, packed in zip(batch["first"].to_pylist(), batch["counters"]):
            shard = counters[offset : offset + _COUNTERS_PER_SHARD]
            buffer = packed.as_buffer()
            shard += np.frombuffer(buffer, f"i{buffer.size // len(shard)}")
    return counters
