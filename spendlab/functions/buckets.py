"""Hash-based pseudo-random numbers derived from row values, stable across recomputation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    substring,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

SEED = 42
NUM_BUCKETS = 10_000


def key_bucket(key_columns: Sequence[str], namespace: str, seed: int = SEED) -> Column:
    """Hash string columns to a bucket from 0 to 9,999.

    MD5 is used so that other tools can reproduce the result. Buckets are independent across
    namespaces, so a sample can be split without all of its rows falling into the same split.
    """
    parts = [lit(f"{seed}:{namespace}:")]
    for name in key_columns:
        parts += [coalesce(name, lit("")), lit("|")]
    digest = md5(concat(*parts[:-1]))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") % NUM_BUCKETS


def row_salt(schema: StructType, num_salts: Column | int) -> Column:
    """Return a salt in [0, ``num_salts``) for rows of any schema, stable across task retries.

    Exact duplicates are spread by input partition, or individually if ``source_row`` is a column.
    """
    columns = [
        col
        for field in schema
        for col in _to_hashable_columns(F.col(field.name), field.dataType)
    ]
    # XOR the partition ID: hashing it would let duplicates from different partitions collide.
    return pmod(xxhash64(*columns).bitwiseXOR(spark_partition_id()), lit(num_salts))


def uniform_hash(*values: Column | str) -> Column:
    """Hash values to a number uniformly distributed on [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) * 2.0**-53


def _to_hashable_columns(value: Column, dtype: DataType) -> list[Column]:
    """Flatten a value into hashable columns.

    Spark can't hash maps or variants, so types that may contain them are cast to string.
    """
    if isinstance(dtype, StructType):
        return [
            col
            for field in dtype
            for col in _to_hashable_columns(value[field.name], field.dataType)
        ]
    return [
        (
            value.cast("string")
            if isinstance(dtype, (ArrayType, MapType, VariantType))
            else value
        )
    ]
