"""Spend trends: year-over-year growth decomposition and monthly forecasts.

Rows are first aggregated by code and year or month, so frequent codes don't cause skew. Codes are
matched exactly, and null is treated as a code of its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from spendlab.columns import CLAIMS, CODE, PAID
from spendlab.functions.amounts import is_finite
from spendlab.functions.periods import PLAUSIBLE_YEARS, month_number
from spendlab.operators.features import with_period
from spendlab.sources.workspace import materialize

_HISTORY_MONTHS = 12
_MIN_MONTHS_TO_TRIM = 6


def decompose_spend_growth(payments: DataFrame) -> DataFrame:
    """Decompose yearly spend growth into volume, mix, price, new-code and dropped-code effects."""
    totals = (
        with_period(payments)
        .filter(isnotnull("year") & (col(CLAIMS) > 0) & is_finite(col(PAID)))
        .groupBy(CODE, "year")
        .agg(F.sum(CLAIMS).alias("claims"), F.sum(PAID).alias("paid"))
    )
    # Emit each total twice: for its own year and as the next year's prior-year value.
    exploded = totals.withColumn("age", explode(lit([0, 1])))
    yoy_by_code = exploded.groupBy(CODE, (col("year") + col("age")).alias("year")).agg(
        *(
            F.sum(when(col("age") == lag, col(name))).alias(prefix + name)
            for lag, prefix in enumerate(["", "prior_"])
            for name in ("claims", "paid")
        )
    )
    paid = col("paid")
    prior_paid = col("prior_paid")
    claims = col("claims")
    prior_claims = col("prior_claims")

    def sum_continuing(value: Column) -> Column:
        return F.sum(when(isnotnull(paid) & isnotnull(prior_paid), value))

    volume = sum_continuing(prior_paid) * (
        sum_continuing(claims) / sum_continuing(prior_claims) - 1
    )
    price = sum_continuing(paid - claims * prior_paid / prior_claims)
    effects = {
        "volume_effect": volume,
        "mix_effect": sum_continuing(paid - prior_paid) - volume - price,
        "price_effect": price,
        "new_code_effect": F.sum(when(isnull(prior_paid), paid)),
        "dropped_code_effect": F.sum(when(isnull(paid), -prior_paid)),
    }
    yearly_effects = yoy_by_code.groupBy("year").agg(
        F.sum(prior_paid).alias("prior_paid"),
        F.sum(paid).alias(PAID),
        *(zeroifnull(effect).alias(name) for name, effect in effects.items()),
    )
    return yearly_effects.dropna(subset=["prior_paid", PAID])


def forecast_spend(payments: DataFrame, max_horizon: int = 3) -> DataFrame:
    """Return rolling-origin spend forecasts and actuals, starting from each code's first month.

    The forecast is the trailing twelve-month mean at the origin, with the largest value capped at
    the second largest so that one spike or data entry error doesn't inflate a year of forecasts.
    """
    has_valid_period = col("year").between(*PLAUSIBLE_YEARS) & col("month").between(
        1, 12
    )
    monthly_spend = materialize(
        with_period(payments)
        .filter(has_valid_period & is_finite(col(PAID)))
        .groupBy(CODE, month_number(col("year"), col("month")).alias("time"))
        .agg(F.sum(PAID).alias(PAID))
    )
    last_month = lit(monthly_spend.agg(F.max("time")).first()[0]).cast("int")
    series = monthly_spend.groupBy(CODE).agg(
        F.min("time").alias("first"),
        map_from_entries(collect_list(struct("time", PAID))).alias("spending"),
    )

    def get_spend(month_index: Column) -> Column:
        return coalesce(col("spending")[month_index], lit(0.0))

    window_start = greatest("first", col("origin") - (_HISTORY_MONTHS - 1))
    spend_desc = sort_array(
        transform(sequence(window_start, "origin"), get_spend), asc=False
    )
    recent = col("recent")
    excess = when(size(recent) >= _MIN_MONTHS_TO_TRIM, recent[0] - recent[1]).otherwise(
        0.0
    )
    total = aggregate(recent, lit(0.0), lambda acc, x: acc + x)
    target_month = col("origin") + col("horizon")
    return (
        series.withColumn("origin", explode(sequence("first", last_month)))
        .withColumn("recent", spend_desc)
        .withColumn("forecast_paid", (total - excess) / size(recent))
        .withColumn("horizon", explode(sequence(lit(1), lit(max_horizon))))
        .select(
            CODE,
            floor((target_month - 1) / 12).cast("int").alias("year"),
            ((target_month - 1) % 12 + 1).alias("month"),
            "horizon",
            when(target_month <= last_month, get_spend(target_month)).alias(
                "actual_paid"
            ),
            "forecast_paid",
        )
    )
