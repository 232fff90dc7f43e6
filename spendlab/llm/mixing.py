"""Mix the sources of a corpus to target weights, with a cap on the epochs per source."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from spendlab.llm.frames import wrap_input_columns, restore_input_columns
from spendlab.llm.words import count_words
from spendlab.operators.joins import lookup_join
from spendlab.operators.ranking import with_position
from spendlab.sources.workspace import stage

# The sample key (``draw``) has 63 bits. These shifts produce progressively finer buckets, from one
# bucket for all keys down to one bucket per key.
_BUCKET_SHIFTS = (63, 55, 43, 0)


@dataclass(frozen=True)
class MixConfig:
    """Target ``budget`` times the corpus word count, capping each source at ``max_epochs``."""

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 42

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "budget can't be negative, and max_epochs must be positive"
            )


def cycling_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit([float(w) for w in cycle])[(col("position") - 1) % len(cycle)]
    return sources.select("source", weight.alias("weight"))


def plan_repeats(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the repeat count of each document (``doc_id``, ``text``, ``source``) in the mix.

    The budget is allocated in proportion to ``weights`` (``source``, ``weight``). Each source is
    capped at ``max_epochs`` times its size, and the excess is redistributed until no source exceeds
    its cap. Every document is included once per full epoch. The partial epoch is sampled in seeded
    order up to the total closest to the target, so the error is at most half a document.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size``, the source's
    ``target``, ``taken`` (words sampled), ``source`` and ``repeats``. Null is treated as a regular
    source, and a null text has size 0. Sources with no words or no positive weight are not sampled;
    multiple weights for a source are summed. Rows with the same id, text and source are sampled
    together as one document. Other columns are ignored, and empty input returns no rows. The result
    is independent of partitioning.
    """
    doc_sizes = stage(_with_size_and_sample_key(docs, config).drop("input"))
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return _with_repeats(
        doc_sizes, _build_source_plans(doc_sizes, weights, config)
    ).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row, with all its columns, by its repeat count from ``plan_repeats``."""
    keyed_docs = _with_size_and_sample_key(docs, config)
    plans = _build_source_plans(
        stage(keyed_docs.drop("input", "doc_id")), weights, config
    )
    copies = explode(array_repeat(lit(0), col("repeats").cast("int")))
    return restore_input_columns(
        _with_repeats(keyed_docs.drop("size"), plans).select("input", copies)
    )


def _with_size_and_sample_key(docs: DataFrame, config: MixConfig) -> DataFrame:
    return wrap_input_columns(
        docs,
        doc_id=col("doc_id"),
        source=col("source"),
        size=count_words(col("text")),
        draw=shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 1),
    )


def _with_repeats(docs: DataFrame, plans: DataFrame) -> DataFrame:
    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    return lookup_join(docs, plans, ["source"]).withColumn(
        "repeats", col("epochs") + extra_copy
    )


def _build_source_plans(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target``, full ``epochs`` and partial-epoch cutoff ``last_draw``."""
    sources = stage(
        doc_sizes.select("source", "size")
        .unionByName(weights.select("source", "weight").dropna(subset="weight"), True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .dropna(subset="source_size")
        .withColumn("cap", col("source_size") * float(config.max_epochs))
    )
    target = least(
        col("weight") * _solve_words_per_weight(sources, config.budget), col("cap")
    )
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    plans = sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )
    remainder = (col("target") - col("epochs") * col("source_size")).alias("rest")
    cutoffs = _find_sampling_cutoffs(doc_sizes, plans.select("source", remainder))
    return stage(lookup_join(plans, cutoffs, ["source"], "left"))


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit of weight at which the capped targets exhaust the budget."""
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * rate > col("cap")
        totals = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        )
        n_words, n_capped, capped_words, uncapped_weight = (
            total or 0 for total in totals.first()
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return rate
        rate = max(rate, (budget * n_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _find_sampling_cutoffs(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the sample key at which each source's cumulative word count is closest to its ``rest``.

    Each pass aggregates finer buckets within the previous cutoff bucket, which avoids sorting a
    source's documents.
    """
    cutoff_buckets = remainders.withColumn("bucket", lit(0).cast("long"))
    prior_words = F.sum("size").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - col("size")
    for coarse_shift, fine_shift in pairwise(_BUCKET_SHIFTS):
        bucketed = doc_sizes.withColumn("bucket", shiftright("draw", coarse_shift))
        cutoff_buckets = stage(
            lookup_join(bucketed, cutoff_buckets.drop("size"), ["source", "bucket"])
            .groupBy("source", "rest", shiftright("draw", fine_shift).alias("bucket"))
            .agg(F.sum("size").alias("size"))
            .withColumn("rest", col("rest") - prior_words)
            .filter("0 <= rest AND rest < size")
        )
    overshoots = (col("rest") <= col("size") / 2).cast("long")
    return cutoff_buckets.select(
        "source", (col("bucket") - overshoots).alias("last_draw")
    )
