"""Scratch storage for intermediate results, and output path resolution."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spendlab.sources import files


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every machine of the cluster can reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="spendlab-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/spendlab-{uuid.uuid4().hex}"


def output_path(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> str:
    """Return ``<out_dir>/<name>``, using a new scratch directory if ``out_dir`` is None.

    Outputs overwrite their path, so a path that contains the input is rejected. An empty
    ``data_dir`` means that the input is not file-based.
    """
    if out_dir is None:
        return f"{new_scratch_path(spark)}/{name}"
    path = f"{str(out_dir).rstrip('/')}/{name}"
    input_path = files.qualify_path(spark, str(data_dir)) if data_dir else ""
    if f"{input_path}/".startswith(f"{files.qualify_path(spark, path)}/"):
        raise ValueError(f"the output {path} would replace the input {data_dir}")
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but as Parquet for smaller files, column pruning and size stats."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
