"""Stream deduplication that handles arbitrarily late and frequent duplicates."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit one row per key, the first time the key is seen. Null keys compare equal.

    Streaming ``dropDuplicates`` shuffles every row before deduplicating, so a hot key would skew
    a single task. Deduplicating each Arrow batch before the shuffle prevents that.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )
