"""Random and hash-based sampling and train/test splits.

Random sampling treats duplicates independently and is reproducible only with the same seed, files
and settings. Hashing the key is deterministic on any cluster, never reassigns a row when others
are added, and keeps duplicates together, which prevents them from leaking between train and test.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, when

from spendlab.columns import PAYMENT_KEY
from spendlab.functions.buckets import NUM_BUCKETS, SEED, key_bucket
from spendlab.operators.features import is_usable, with_period

SAMPLE_FRACTION = 0.05
TRAIN_FRACTION = 0.8


def below_fraction(bucket: Column, fraction: float) -> Column:
    """Return whether ``bucket`` is in the lowest ``fraction`` of all buckets."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must be from 0 to 1, not {fraction}")
    return bucket < round(fraction * NUM_BUCKETS)


def sample_rows(
    df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Sample about ``fraction`` of the rows without replacement, hashing ``key`` if given."""
    if key is None:
        return df.sample(fraction=float(fraction), seed=seed)
    return df.filter(below_fraction(key_bucket(key, "sample", seed), fraction))


def split_rows(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``side`` column assigning each row to 'train' or 'test', hashing ``key`` if given."""
    bucket = rand(seed) * NUM_BUCKETS if key is None else key_bucket(key, "split", seed)
    return df.withColumn("side", assign_split(bucket, train_fraction))


def assign_split(bucket: Column, train_fraction: float = TRAIN_FRACTION) -> Column:
    """Map a split bucket to 'train' or 'test'."""
    return when(below_fraction(bucket, train_fraction), "train").otherwise("test")


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split, 'train' or 'test'."""
    return df.filter(col("side") == split)


def count_rows_by_stage(payments: DataFrame) -> DataFrame:
    """Count total, usable and hash-sampled rows, and the splits of the last two, in one pass."""
    grouped = split_rows(with_period(payments), key=PAYMENT_KEY).groupBy(
        is_usable().alias("usable"),
        below_fraction(key_bucket(PAYMENT_KEY, "sample"), SAMPLE_FRACTION).alias(
            "sampled"
        ),
        (col("side") == "train").alias("trains"),
    )
    usable = col("usable")
    in_sample = col("sampled")
    in_train = col("trains")
    stage_filters = {
        "table": lit(True),
        "usable": usable,
        "train": usable & in_train,
        "test": usable & ~in_train,
        "sample": in_sample,
        "sample_train": in_sample & in_train,
        "sample_test": in_sample & ~in_train,
    }
    totals = grouped.count().agg(
        *(
            F.sum(when(cond, col("count"))).alias(stage)
            for stage, cond in stage_filters.items()
        )
    )
    return totals.fillna(0).unpivot([], list(stage_filters), "stage", "num_rows")
