"""Rankings and running totals of payment records by amount. Non-finite amounts are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spendlab.columns import PAID, PAYMENT_COLUMNS
from spendlab.functions.amounts import is_finite
from spendlab.operators.distribution import running_total
from spendlab.operators.ranking import top_k


def top_payments(payments: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top ``k`` records by value and by magnitude, breaking ties on the payment columns.

    A record whose magnitude is below the k-th largest amount cannot appear in either ranking.
    Finding that threshold scans one column, and predicate pushdown then lets the Parquet reader
    skip most of the remaining data.
    """
    paid = col(PAID)
    valid_payments = payments.filter(is_finite(paid))
    (threshold,) = min(
        valid_payments.select(paid).orderBy(paid.desc()).take(k), default=[0.0]
    )
    candidates = valid_payments.filter((paid >= threshold) | (paid <= -threshold))
    by_value, by_magnitude = (
        top_k(candidates, [sort_key.desc(), *PAYMENT_COLUMNS], k).withColumn(
            "ranking", lit(ranking)
        )
        for ranking, sort_key in (("value", paid), ("magnitude", F.abs(paid)))
    )
    return by_value.union(by_magnitude).select("ranking", "rank", *PAYMENT_COLUMNS)


def running_paid_total(payments: DataFrame) -> DataFrame:
    """Add the cumulative count and sum of all amounts greater than or equal to each record's."""
    paid = col(PAID)
    terms = {"cumulative_records": lit(1), "cumulative_paid": paid}
    return running_total(payments.filter(is_finite(paid)), -paid, terms)
