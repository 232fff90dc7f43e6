"""Range partitioning with boundaries that are fixed before the shuffle.

``repartitionByRange`` hides its boundaries and resamples them for each action. With known
boundaries, ranges can be counted without a shuffle, and a row can be replicated to several. The
boundaries are sampled; they affect load balancing but never the result.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    from_json,
    get,
    lit,
    pmod,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from spendlab.functions.arrays import evaluate_once
from spendlab.operators.joins import get_shuffle_partitions

_SAMPLED_KEYS_PER_RANGE = 64


@dataclass(frozen=True)
class RangePartitioning:
    """``count`` ranges of similar size. ``cuts`` holds the lower bound of all but the first."""

    cuts: Column
    count: int

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        """Split a single orderable column into at most one range per shuffle partition."""
        keys, max_ranges = keys.toDF("key"), get_shuffle_partitions(keys.sparkSession)
        stride = 1 + keys.count() // (max_ranges * _SAMPLED_KEYS_PER_RANGE)
        sampled_keys = keys.filter(pmod(xxhash64("key"), lit(stride)) == 0)
        sample = sampled_keys.agg(sort_array(collect_set("key")).alias("keys"))
        size = F.size("keys")
        cuts = F.filter(
            "keys",
            lambda _, i: (i > 0) & (i.cast("long") * max_ranges % size < max_ranges),
        )
        # JSON packs thousands of cut points of any type into one literal, which Spark parses once.
        cuts_json, num_cuts = sample.select(to_json(cuts), F.size(cuts)).first()
        return cls(
            sort_array(from_json(lit(cuts_json), sample.schema[0].dataType)),
            num_cuts + 1,
        )

    def number(self, key: Column) -> Column:
        """Find a key's zero-based range ID by binary search."""
        steps = [
            1 << bit for bit in reversed(range(max(self.count - 1, 1).bit_length()))
        ]

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                can_advance = get(self.cuts, index + step - 1) <= target
                return when(can_advance, index + step).otherwise(index)

            return aggregate(lit(steps), lit(0), advance)

        return evaluate_once(key, binary_search)

    def deal(self, df: DataFrame, range_id_col: str) -> DataFrame:
        """Repartition ``df``, using each row's range ID as its partition ID."""
        return df.repartitionById(self.count, col(range_id_col))
