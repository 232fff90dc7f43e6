"""Parquet sources and sinks."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from spendlab.sources.schemas import conform


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet and conform it to ``schema``, validating before any rows are scanned."""
    return conform(spark.read.parquet(path), schema)


def materialize_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting existing output, and read it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def read_vectors(
    spark: SparkSession, path: str, vector_col: str = "features"
) -> DataFrame:
    """Read a Parquet table with its vector column typed as ``VectorUDT`` for MLlib estimators."""
    fields = [
        StructField(vector_col, VectorUDT()) if field.name == vector_col else field
        for field in spark.read.parquet(path).schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)
