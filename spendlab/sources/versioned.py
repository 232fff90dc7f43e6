"""Versioned Parquet tables with snapshot reads and atomic, crash-safe commits."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendlab.sources import files


@dataclass(frozen=True)
class CommitLog:
    """A directory of numbered JSON commits, where the latest defines the current state.

    Write data to a new directory before committing it, so readers never see a partial write.
    """

    spark: SparkSession
    folder: str

    def version(self) -> int:
        """Return the latest commit version, or 0 if the log is empty."""
        file_sizes = files.list_file_sizes(self.spark, self.folder)
        return max(
            (
                int(name.removesuffix(".json"))
                for name in file_sizes
                if name.endswith(".json")
            ),
            default=0,
        )

    def latest(self) -> dict:
        """Read the latest commit."""
        if not (version := self.version()):
            raise FileNotFoundError(f"{self.folder} records no finished write")
        return files.read_json(self.spark, self._path(version))

    def append(self, commit: dict) -> None:
        """Append a commit atomically."""
        files.create_json(self.spark, self._path(self.version() + 1), commit)

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:09d}.json"


class VersionedTable:
    """A table whose data directories are tracked in a commit log.

    Each version can record a high-water ``mark`` of the input processed. Assumes a single writer.
    Data is never deleted; ``unused_folders`` lists the directories eligible for cleanup.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._ledger = CommitLog(spark, f"{path}/versions")

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return self._ledger.version()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def mark(self) -> int | None:
        """Return the high-water mark of the latest version, if any."""
        return self._ledger.latest()["mark"] if self.exists() else None

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version. Later commits don't affect the result."""
        commit = self._ledger.latest()
        return self._scan(commit, commit["folders"])

    def replace(
        self, rows: DataFrame, mark: int | None = None, partition_by: str | None = None
    ) -> None:
        """Commit a new version that replaces the table's contents with ``rows``."""
        self._commit([], rows, mark, partition_by)

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the latest version, for a retention job to remove."""
        existing_dirs = files.list_file_sizes(self._spark, f"{self._path}/data").keys()
        return sorted(
            map(self._folder, existing_dirs - set(self._ledger.latest()["folders"]))
        )

    def _commit(
        self,
        retained_dirs: list[str],
        rows: DataFrame,
        mark: int | None,
        partition_by: str | None = None,
    ) -> None:
        dir_name = uuid.uuid4().hex
        rows.write.parquet(self._folder(dir_name), partitionBy=partition_by)
        commit = {
            "folders": [*retained_dirs, dir_name],
            "mark": mark,
            "schema": rows.schema.jsonValue(),
        }
        self._ledger.append(commit)

    def _scan(self, commit: dict, dir_names: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(*map(self._folder, dir_names))

    def _folder(self, dir_name: str) -> str:
        return f"{self._path}/data/{dir_name}"
