"""Sparse vectors and constant arrays built from native Spark SQL types.

A vector is a struct that matches MLlib's sparse vector storage layout. The cost of building one
is independent of its size, and no per-feature metadata is held in memory.
Use ``sources.parquet.read_vectors`` or ``as_ml_vector`` to convert these structs to MLlib vectors.
"""

from collections.abc import Iterable, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrays_zip,
    from_json,
    inline,
    lit,
    split,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

_SPARSE_VECTOR_TYPE = 0


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse vector from its size, ascending indices and corresponding values."""
    return struct(
        lit(_SPARSE_VECTOR_TYPE).cast("byte").alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )


def one_hot(index: Column, size: int, value: Column | float = 1.0) -> Column:
    """Build a vector with ``value`` at ``index`` and 0 elsewhere."""
    return sparse_vector(lit(size), array(index), array(lit(value)))


def assemble_features(
    numeric_columns: Sequence[Column], one_hot_vector: Column
) -> Column:
    """Concatenate numeric columns and a one-hot vector into a single feature vector."""
    num_numeric = len(numeric_columns)
    return sparse_vector(
        one_hot_vector["size"] + num_numeric,
        array(
            *map(lit, range(num_numeric)), one_hot_vector["indices"][0] + num_numeric
        ),
        array(
            *(col.cast("double") for col in numeric_columns),
            one_hot_vector["values"][0],
        ),
    )


def vector_entries(vector: Column) -> Column:
    """Explode a vector into one ``(slot, value)`` row per stored entry."""
    return inline(arrays_zip(vector["indices"], vector["values"])).alias(
        "slot", "value"
    )


def as_ml_vector(vector: Column) -> Column:
    """Convert a struct to an MLlib vector without writing it out; Spark has no cast for this."""
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector.alias("vector"))), schema)["vector"]


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a non-empty array literal that is a single plan node regardless of its length."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
