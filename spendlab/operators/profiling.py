"""Single-pass profiling of the extract: exact statistics, and sketches where those are costly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    percentile_approx,
    posexplode,
    signum,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from spendlab.columns import PAYMENT_KEY, PERIOD, PROVIDER
from spendlab.operators.features import with_period

# A theta sketch keeps the 2^10 smallest hashes, for a relative standard error of 3.1%. The
# retained hashes don't depend on row order or duplicates.
_SKETCH_BITS = 10

# An approximate quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Give each variable's counts, mean, sample deviation and range, ignoring its nulls."""

    def profile_column(name: str) -> Column:
        value = F.col(name).cast("double")
        return struct(
            lit(name).alias("variable"),
            count(value).alias("num_values"),
            (count("*") - count(value)).alias("num_missing"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("stddev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return _aggregate_to_rows(df, [profile_column(name) for name in columns])


def population_stability(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure each column's distribution drift between two DataFrames. Values must not be null.

    ``psi`` is the population stability index over bins that double in width away from 0, which
    suits long tails and needs no quantiles. Above 0.25 is commonly considered significant drift.
    """
    values = [F.col(name).cast("double").alias(name) for name in columns]
    combined = old.select(*values, lit("old").alias("set")).union(
        new.select(*values, lit("new"))
    )
    log2_bin = signum("value") * length(F.bin(F.abs("value").try_cast("long")))
    bin_counts = (
        combined.unpivot("set", list(columns), "variable", "value")
        .groupBy("variable", log2_bin)
        .agg(*(count_if(F.col("set") == name).alias(name) for name in ("old", "new")))
    )

    def bin_share(name: str) -> Column:
        # Additive smoothing keeps the PSI finite when a bin is empty in one of the datasets.
        smoothed = F.col(name) + 0.5
        return smoothed / F.sum(smoothed).over(Window.partitionBy("variable"))

    psi_term = (bin_share("new") - bin_share("old")) * log(
        bin_share("new") / bin_share("old")
    )
    return (
        bin_counts.withColumn("term", psi_term)
        .groupBy("variable")
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            when(least(F.sum("old"), F.sum("new")) > 0, F.sum("term")).alias("psi"),
        )
    )


def approx_cut_points(
    df: DataFrame, features: Sequence[str], num_bins: int = 32
) -> DataFrame:
    """Compute approximate cut points that split each feature into equal-frequency bins."""
    percentiles = lit([i / num_bins for i in range(1, num_bins)])

    def compute_quantiles(name: str) -> Column:
        values = percentile_approx(
            F.col(name).cast("double"), percentiles, _QUANTILE_ACCURACY
        )
        return struct(
            lit(name).alias("feature"),
            count("*").alias("num_rows"),
            values.alias("values"),
        )

    return (
        _aggregate_to_rows(df, [compute_quantiles(name) for name in features])
        .select("feature", "num_rows", posexplode("values").alias("position", "value"))
        .select("feature", (F.col("position") + 1).alias("cut"), "num_rows", "value")
    )


def approx_distinct_counts(payments: DataFrame, rsd: float) -> DataFrame:
    """Estimate the cardinality of each string column and of the composite payment key.

    ``rsd`` is the maximum relative standard error allowed.
    """
    # Spark's hash skips nulls, so also hash a null flag for each key column.
    key_hash = xxhash64(*PAYMENT_KEY, *map(isnull, PAYMENT_KEY))
    columns = {**{name: F.col(name) for name in PAYMENT_KEY}, "payment_key": key_hash}
    estimates = [
        struct(
            lit(name).alias("subject"),
            approx_count_distinct(col, rsd).alias("estimate"),
        )
        for name, col in columns.items()
    ]
    return _aggregate_to_rows(payments, estimates)


def approx_monthly_providers(payments: DataFrame) -> DataFrame:
    """Estimate distinct providers per month, and cumulatively by merging the monthly sketches."""
    # Sketches ignore empty strings, so hash the provider first to count them.
    provider_hash = when(isnotnull(PROVIDER), xxhash64(PROVIDER))
    monthly_sketches = (
        with_period(payments)
        .groupBy(*PERIOD)
        .agg(
            count("*").alias("num_records"),
            theta_sketch_agg(provider_hash, _SKETCH_BITS).alias("active"),
        )
    )
    cumulative_sketch = theta_union_agg("active", _SKETCH_BITS).over(
        Window.orderBy(*PERIOD)
    )
    return monthly_sketches.select(
        *PERIOD,
        "num_records",
        theta_sketch_estimate("active").alias("active_providers"),
        theta_sketch_estimate(cumulative_sketch).alias("providers_so_far"),
    )


def _aggregate_to_rows(df: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
