"""Structured Streaming helpers for reading tables, running queries and upserting results."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spendlab.sources import files
from spendlab.sources.keyed import KeyedTable
from spendlab.sources.schemas import conform
from spendlab.sources.tables import InputTable
from spendlab.sources.workspace import cached, is_local_mode

logger = logging.getLogger(__name__)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# State is unbounded, so store it off-heap in RocksDB and checkpoint only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Starting a query temporarily modifies session settings, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and compaction settings for a streaming query.

    Attributes:
        files_per_batch: Maximum files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If unset, the query
            stops after processing the available files.
        compact_every: Number of micro-batches between compactions of an upserted table.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    compact_every: int = 100


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, table: InputTable, data_dir: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a table's Parquet files as a stream that conforms to its declared schema.

    Existing files are validated and cast as in a batch read. They also determine the source
    schema, which later files must match.
    """
    path = table.path(data_dir)
    source_schema = table.schema
    if spark.read.schema(source_schema).parquet(path).inputFiles():
        source_schema = spark.read.parquet(path).schema
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    # The default maxFileAge would skip late-arriving files over a week older than the newest one.
    reader = spark.readStream.schema(source_schema).option("maxFileAge", "36500d")
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return conform(reader.parquet(path), table.schema)


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    path: str,
    trigger_config: TriggerConfig,
) -> None:
    """Run a stream in update mode, passing each micro-batch and its ID to ``write_batch``.

    After a restart, the last batch may be replayed with the same rows and batch ID.
    """

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        # Cache the batch so that each action does not recompute its stateful operators.
        with cached(batch_df):
            logger.info("batch %d of %s has %d rows", batch_id, path, batch_df.count())
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_cached)
    _run_query(
        stream_df.sparkSession,
        writer.option("checkpointLocation", f"{path}/checkpoint"),
        trigger_config,
    )


def upsert_stream(
    agg_df: DataFrame, keys: Sequence[str], path: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Upsert a streaming aggregate into ``<path>/table`` after each batch, and return the table."""
    spark = agg_df.sparkSession
    table = KeyedTable(spark, f"{path}/table", keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.mark() != batch_id:
            table.upsert(batch_df, mark=batch_id)
        if (batch_id + 1) % trigger_config.compact_every == 0:
            table.compact()

    for_each_batch(agg_df, upsert_batch, path, trigger_config)
    return table.read() if table.exists() else spark.createDataFrame([], agg_df.schema)


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, trigger_config: TriggerConfig
) -> None:
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with _QUERY_START_LOCK, _apply_default_settings(
        spark, _STATE_SETTINGS | _local_mode_settings(spark)
    ):
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _local_mode_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local_mode(spark):
        return {}
    return {
        # AQE can't coalesce state partitions, and the default of 200 would overload one machine.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # On a local filesystem, the default manager spawns several processes per checkpoint file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. Queries retain their startup settings."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
