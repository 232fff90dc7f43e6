"""The four input tables and a helper for building small DataFrames from literal rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlab.columns import SOURCE_ROW
from spendlab.sources.mapping import MappedPath, map_columns
from spendlab.sources.parquet import scan_parquet
from spendlab.sources.schemas import (
    DELIVERY_SCHEMA,
    PAYMENT_SCHEMA,
    PREDICTION_SCHEMA,
    RUN_SCHEMA,
)
from spendlab.sources.workspace import stage


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory named ``<name>.parquet`` in the data directory."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Resolve the table path. A path ending in ``.parquet`` is treated as the table itself."""
        base_path = str(data_dir).rstrip("/")
        return (
            base_path
            if base_path.endswith(".parquet")
            else f"{base_path}/{self.name}.parquet"
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read and validate the table. For payments, apply the path's column mapping, if any."""
        if self is PAYMENTS and isinstance(data_dir, MappedPath):
            return map_columns(
                spark.read.parquet(self.path(data_dir)), data_dir.columns
            )
        return scan_parquet(spark, self.path(data_dir), self.schema)

    def read_numbered(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with a ``source_row`` ID to distinguish duplicate rows."""
        return with_source_row(self.read(spark, data_dir))


PAYMENTS = InputTable("provider_payments", PAYMENT_SCHEMA)
DELIVERIES = InputTable("payment_deliveries", DELIVERY_SCHEMA)
PREDICTIONS = InputTable("prediction_log", PREDICTION_SCHEMA)
RUNS = InputTable("model_runs", RUN_SCHEMA)


def with_source_row(df: DataFrame) -> DataFrame:
    """Add a ``source_row`` ID that distinguishes duplicates and is stable across task retries.

    Rows read directly from Parquet use a hash of their file name and row index. Other rows get
    generated IDs and are staged in the shared directory so that the IDs are computed only once.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            SOURCE_ROW, xxhash64(metadata["file_name"], metadata["row_index"])
        )
    except AnalysisException:
        return stage(df.withColumn(SOURCE_ROW, monotonically_increasing_id()))


def inline_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
