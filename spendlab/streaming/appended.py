"""An append-only Parquet sink with exactly-once semantics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendlab.sources import files


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table partitioned by batch ID, so a replayed micro-batch overwrites its earlier attempt."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partition, selecting only the table's columns."""
        batch_df.select(self.schema.names).write.parquet(
            f"{self.path}/batch={batch_id}", mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Read all micro-batches written so far."""
        if not files.list_file_sizes(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )
