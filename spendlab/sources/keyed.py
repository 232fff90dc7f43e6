"""A merge-on-read table whose upsert cost scales with the changes, not the table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from spendlab.operators.joins import lookup_join
from spendlab.sources.versioned import VersionedTable

_VERSION_COLUMN = "stored_in_version"


class KeyedTable(VersionedTable):
    """A table stored as an immutable base plus one delta directory per upsert.

    On read, the latest change for each key replaces all earlier rows with that key.
    """

    def __init__(self, spark: SparkSession, path: str, key_cols: Sequence[str]) -> None:
        super().__init__(spark, path)
        self._keys = key_cols

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._current().drop(_VERSION_COLUMN)

    def written_since(self, version: int) -> DataFrame:
        """Read rows written after a version, using Parquet statistics to skip older files."""
        return (
            super().read().filter(col(_VERSION_COLUMN) > version).drop(_VERSION_COLUMN)
        )

    def upsert(self, changes_df: DataFrame, mark: int | None = None) -> None:
        """Upsert one row per key. The first write becomes the base and may have duplicate keys.

        Later changes are evaluated twice, so they should be cached. If empty, nothing is written.
        """
        versioned_df = changes_df.withColumn(_VERSION_COLUMN, lit(self.version() + 1))
        if not self.exists():
            self._commit([], versioned_df, mark)
        elif not changes_df.isEmpty():
            self._commit(
                self._ledger.latest()["folders"], versioned_df.hint("rebalance"), mark
            )

    def compact(self) -> None:
        """Merge any deltas into a new base to speed up reads."""
        if len(self._ledger.latest()["folders"]) > 1:
            self._commit([], self._current(), self.mark())

    def _current(self) -> DataFrame:
        commit = self._ledger.latest()
        base_df = self._scan(commit, commit["folders"][:1])
        delta_dirs = commit["folders"][1:]
        if not delta_dirs:
            return base_df
        changes_df = self._scan(commit, delta_dirs)
        latest_df = changes_df.groupBy(*self._keys).agg(
            max_by(struct("*"), _VERSION_COLUMN).alias("last")
        )
        unchanged_df = lookup_join(
            base_df, changes_df.select(*self._keys), self._keys, "anti"
        )
        return unchanged_df.union(latest_df.select("last.*"))
