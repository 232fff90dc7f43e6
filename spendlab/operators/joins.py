"""A many-to-one join that handles lookup tables of any size and skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from spendlab.functions.buckets import SEED, row_salt

BROADCAST_LIMIT_SETTING = "spark.spendlab.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024**2

_SALTED_HASH = "_salted_hash"
_TASK = "_join_task"
_KEY_FOUND = "_key_found"

# Per-row and per-field memory overhead in a join's hash table, excluding string contents.
_ROW_BYTES = 64
_FIELD_BYTES = 16

_HOT_KEY_SAMPLE = 0.01

# Salts hash to tasks at random, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8

# Spark coalesces small shuffle partitions, but never adds any when all of them are too large.
_ROWS_PER_TASK = 500_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast lookup, in bytes as estimated by ``measure``."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def measure(df: DataFrame) -> tuple[int, int]:
    """Return a flat table's row count and its estimated size in a join, in bytes."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    num_rows, string_bytes = df.agg(
        count("*"), F.sum(octet_length(concat_ws("", *string_cols)))
    ).first()
    return num_rows, (string_bytes or 0) + num_rows * (
        _ROW_BYTES + len(df.columns) * _FIELD_BYTES
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key, using null-safe equality.

    ``how`` is 'inner', 'left', 'semi' or 'anti'. ``size`` is an upper bound on the lookup's bytes
    from an earlier ``measure``. Without it, the lookup is measured first, so it should be stored,
    cached or materialized. The lookup is broadcast if it fits within the session's
    ``spark.spendlab.maxBroadcastBytes``. Otherwise both sides are shuffled, and hot keys are salted
    in proportion to their row counts. Input too large for the session's shuffle partitions gets
    more partitions rather than larger ones.
    """
    if mismatched := [
        key for key in keys if df.schema[key].dataType != lookup.schema[key].dataType
    ]:
        raise TypeError(
            f"keys are hashed, so both sides need the same type for {mismatched}"
        )
    spark = df.sparkSession
    broadcast_threshold = get_broadcast_threshold(spark)
    if size is None:
        _, size = measure(lookup)
    if size <= broadcast_threshold:
        return _join(df, broadcast(lookup), keys, how)

    key_hash = xxhash64(*keys)
    sample_size = _sample(df).count()
    num_partitions = _estimate_num_partitions(spark, sample_size)
    num_salts = compute_salt_counts(df, key_hash, sample_size)
    salted = df.withColumn(
        _SALTED_HASH, key_hash.bitwiseXOR(row_salt(df.schema, num_salts))
    )
    replicated = lookup.withColumn(
        _SALTED_HASH, explode(sequence(lit(0), num_salts - 1))
    )
    replicated = replicated.withColumn(
        _SALTED_HASH, key_hash.bitwiseXOR(col(_SALTED_HASH))
    )
    # A shuffle hash join avoids sorting if each lookup partition fits in memory. In a sort-merge
    # join, the leading hash resolves nearly every comparison without reading the join keys.
    strategy = (
        "shuffle_hash" if size <= broadcast_threshold * num_partitions else "merge"
    )
    if num_partitions > get_shuffle_partitions(spark):
        joined = _salted_join(salted, replicated, keys, how, strategy, num_partitions)
    else:
        joined = _join(salted, replicated.hint(strategy), [_SALTED_HASH, *keys], how)
    return joined.drop(_SALTED_HASH)


def _join(df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    # Spark needs plain equality to see that the sides are co-partitioned and skip a second shuffle.
    conditions = [
        col(key) == col(alias) if key == _TASK else col(key).eqNullSafe(col(alias))
        for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    strategy: str,
    num_partitions: int,
) -> DataFrame:
    """Join salted inputs in ``num_partitions``. A key's consecutive salts distribute evenly."""
    partition_id = pmod(col(_SALTED_HASH), lit(num_partitions)).cast("int")
    df, lookup = (
        side.withColumn(_TASK, partition_id).repartitionById(num_partitions, col(_TASK))
        for side in (df, lookup)
    )
    keys = [_SALTED_HASH, *keys, _TASK]
    if how not in ("semi", "anti"):
        return _join(df, lookup.hint(strategy), keys, how).drop(_TASK)
    # Spark would push a semi or anti join below the repartition, into the session's partitions.
    lookup_keys = lookup.select(*keys).distinct().withColumn(_KEY_FOUND, lit(True))
    joined = _join(df, lookup_keys.hint(strategy), keys, "left")
    return joined.filter(isnull(_KEY_FOUND) == (how == "anti")).drop(_TASK, _KEY_FOUND)


def _sample(df: DataFrame) -> DataFrame:
    return df.sample(_HOT_KEY_SAMPLE, SEED)


def _estimate_num_partitions(spark: SparkSession, sample_size: int) -> int:
    return max(
        get_shuffle_partitions(spark),
        math.ceil(sample_size / _HOT_KEY_SAMPLE / _ROWS_PER_TASK),
    )


def compute_salt_counts(
    df: DataFrame, key_hash: Column, sample_size: int | None = None
) -> Column:
    """Return each key's salt count, proportional to its row count and rounded up to a power of two.

    Only keys that exceed half a partition are salted, so there are at most two hot keys per
    partition. Key frequencies come from a sample, which is counted unless ``sample_size`` is
    given; an inaccurate estimate never changes a join's result.
    """
    sample = _sample(df).select(key_hash.alias("key_hash"))
    if sample_size is None:
        sample_size = sample.count()
    key_partitions = (
        col("count")
        * _estimate_num_partitions(df.sparkSession, sample_size)
        / max(sample_size, 1)
    )
    hot_keys = (
        sample.groupBy("key_hash")
        .count()
        .filter((col("count") > 1) & (key_partitions > 0.5))
    )
    salt_tiers = hot_keys.groupBy(ceil(log2(key_partitions * _SALTS_PER_TASK))).agg(
        collect_list("key_hash")
    )
    cases = (
        when(key_hash.isin(hashes), 2**power) for power, hashes in salt_tiers.collect()
    )
    return coalesce(*cases, lit(1))
