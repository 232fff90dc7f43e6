"""Residual diagnostics for both fitted models and logged runs.

Scored rows have a finite ``label`` and ``prediction``. Summaries are grouped by ``keys``, and
none of them shuffles all of a group's rows to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_samp,
    when,
)

from spendlab.columns import CODE, LABEL, PAID, PERIOD, PREDICTION
from spendlab.functions.amounts import is_finite, log_target
from spendlab.functions.metrics import (
    SIGMAS,
    exceeds_threshold,
    high_threshold,
    percent_error,
    r_squared,
    residual,
    rmse,
)
from spendlab.operators.distribution import exact_quantiles, order_statistics
from spendlab.operators.features import with_period
from spendlab.operators.joins import lookup_join
from spendlab.operators.ranking import top_k
from spendlab.sources.workspace import materialize

_WHISKER_IQR_MULTIPLIER = 1.5

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000


def is_scorable() -> Column:
    """Return whether a log entry has a finite amount and a finite prediction."""
    return is_finite(col(PAID)) & is_finite(col(PREDICTION))


def get_scored_entries(prediction_log: DataFrame) -> DataFrame:
    """Filter a prediction log to scorable entries and add the period and label columns."""
    return with_period(prediction_log.filter(is_scorable())).withColumn(
        LABEL, log_target(col(PAID))
    )


def build_scorecard(prediction_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute accuracy metrics per run and full outer join them with the run registry."""
    entries = prediction_log.select(
        "run_id",
        when(is_scorable(), log_target(col(PAID))).alias(LABEL),
        when(is_scorable(), col(PREDICTION)).alias(PREDICTION),
    )
    metrics = entries.groupBy("run_id").agg(
        count(LABEL).alias("num_scored"),
        count_if(isnull(LABEL)).alias("num_skipped"),
        rmse().alias("rmse"),
        r_squared().alias("r2"),
    )
    registry = runs.select("run_id", "model", "training_time_seconds", "notes")
    return registry.join(metrics, "run_id", "full").fillna(
        0, ["num_scored", "num_skipped"]
    )


def monthly_error(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compare the mean label with the mean prediction per month.

    ``error_pct`` compares the two log-scale means, so it is not an error in currency units.
    """
    monthly_means = scored.groupBy(*keys, *PERIOD).agg(
        count("*").alias("num_records"),
        avg(LABEL).alias("avg_actual"),
        avg(PREDICTION).alias("avg_predicted"),
    )
    return monthly_means.withColumn(
        "error_pct", percent_error("avg_actual", "avg_predicted")
    )


def monthly_spend_fit(scored: DataFrame) -> DataFrame:
    """Compare the mean actual amount with the mean predicted amount per month.

    A log-scale model tends to underestimate the mean amount because of retransformation bias.
    """
    return scored.groupBy(*PERIOD).agg(
        avg(PAID).alias("avg_actual"),
        avg(expm1(PREDICTION)).alias("avg_predicted"),
        count("*").alias("num_records"),
    )


def smearing_factor(scored: DataFrame) -> float | None:
    """Compute the factor that scales the sum of exp(prediction) to the sum of exp(label)."""
    return scored.agg(F.sum(exp(LABEL)) / F.sum(exp(PREDICTION))).first()[0]


def calibrated_spend_fit(scored: DataFrame, factor: float | None) -> DataFrame:
    """Extend ``monthly_spend_fit`` with the smearing-corrected mean predicted amount."""
    factor_col = lit(factor).cast("double")
    return monthly_spend_fit(scored).select(
        *PERIOD,
        "num_records",
        "avg_actual",
        "avg_predicted",
        factor_col.alias("smearing_factor"),
        (factor_col * (col("avg_predicted") + 1) - 1).alias("avg_calibrated"),
    )


def residual_detail(scored: DataFrame) -> DataFrame:
    """Return each row's residual with its period and code."""
    return scored.select(*PERIOD, CODE, LABEL, PREDICTION, residual().alias("residual"))


def histogram(
    scored: DataFrame,
    keys: Sequence[str],
    bin_width: float = 0.25,
    bins_per_side: int = 40,
) -> DataFrame:
    """Count residuals in left-closed bins. The first and last bins are unbounded."""
    min_bin = lit(-bins_per_side)
    max_bin = lit(bins_per_side - 1)
    scaled = least(greatest(residual() / bin_width, min_bin), max_bin)
    counts = scored.groupBy(*keys, floor(scaled).cast("int").alias("bin")).agg(
        count("*").alias("num_records")
    )
    group_size = F.sum("num_records").over(Window.partitionBy(*keys))
    return counts.withColumn("share", col("num_records") / group_size)


def boxplot(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of each group's residuals."""
    residuals = scored.select(*keys, residual().alias("residual"))
    quartiles = exact_quantiles(
        residuals, keys, "residual", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    margin = _WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = col("residual").between(col("q1") - margin, col("q3") + margin)
    return (
        lookup_join(residuals, materialize(quartiles), keys)
        .groupBy(*quartiles.columns)
        .agg(
            F.min(when(is_inlier, col("residual"))).alias("whisker_low"),
            F.max(when(is_inlier, col("residual"))).alias("whisker_high"),
            count_if(~is_inlier).alias("num_outliers"),
        )
    )


def summarize_by_prediction_decile(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize residuals by prediction decile within each group.

    A row is above decile d if at least d/10 of its group has a strictly lower prediction, so tied
    predictions share a decile and some deciles may be empty.
    """
    cutoff_deciles = {f"cut_{d}": d for d in range(1, 10)}

    def get_cutoff_indices(group_size: Column) -> dict[str, Column]:
        return {
            name: ceil(group_size * d / 10) - 1 for name, d in cutoff_deciles.items()
        }

    cutoffs = order_statistics(scored, keys, PREDICTION, get_cutoff_indices).drop(
        "num_records"
    )
    decile = 1 + sum(
        (col(PREDICTION) > col(name)).cast("int") for name in cutoff_deciles
    )
    return (
        lookup_join(scored, materialize(cutoffs), keys)
        .groupBy(*keys, decile.alias("decile"))
        .agg(
            count("*").alias("num_records"),
            avg(PREDICTION).alias("avg_predicted"),
            avg(residual()).alias("avg_residual"),
            stddev_samp(residual()).alias("stddev_residual"),
        )
    )


def filter_high_outliers(
    scored: DataFrame, keys: Sequence[str], sigmas: float = SIGMAS
) -> DataFrame:
    """Return rows with an unusually high residual, adding ``residual`` and ``threshold``."""
    residuals = scored.withColumn("residual", residual())
    thresholds = residuals.groupBy(*keys).agg(
        high_threshold("residual", sigmas).alias("threshold")
    )
    joined = lookup_join(residuals, materialize(thresholds), keys)
    return joined.filter(exceeds_threshold(col("residual"), col("threshold")))


def rank_codes_by_error(
    scored: DataFrame, keys: Sequence[str], k: int = 10
) -> DataFrame:
    """Rank the top ``k`` codes in each group by total squared error."""
    metrics = {
        "num_records": count("*"),
        "squared_error": F.sum(residual() * residual()),
        "rmse": rmse(),
        "avg_residual": avg(residual()),
    }
    code_errors = scored.groupBy(*keys, CODE).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    # Round to six decimals so that floating-point summation order doesn't break ties.
    top_codes = top_k(
        code_errors, [F.round("squared_error", 6).desc(), CODE], k, within=keys
    )
    return top_codes.select(*keys, "rank", CODE, *metrics)


def approx_error_percentiles(
    scored: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of each group's absolute error."""
    probabilities = [percentile / 100 for percentile in percentiles]
    group_stats = scored.groupBy(*keys).agg(
        count("*").alias("num_records"),
        percentile_approx(F.abs(residual()), probabilities, _PERCENTILE_ACCURACY).alias(
            "errors"
        ),
    )
    pairs = explode(map_from_arrays(lit(list(percentiles)), "errors"))
    return group_stats.select("*", pairs.alias("percentile", "abs_error")).select(
        *keys, "percentile", "num_records", "abs_error"
    )
