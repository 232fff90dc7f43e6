"""Deduplication and upserts of delivered lines, each holding all measures for its payment key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from spendlab.columns import MEASURE_COLUMNS, PAID, PAYMENT_KEY, PERIOD
from spendlab.functions.amounts import finite_or_null
from spendlab.operators.features import with_period
from spendlab.operators.joins import lookup_join
from spendlab.sources.workspace import materialize


def latest_line() -> Column:
    """Aggregate to a struct of the latest line and its measures, by ``sent_at`` then ``line_id``."""
    return F.max(struct("sent_at", "line_id", *MEASURE_COLUMNS))


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines, keeping the latest for each payment key."""
    latest_lines = lines.groupBy(*PAYMENT_KEY).agg(latest_line().alias("line"))
    return latest_lines.select(*PAYMENT_KEY, "line.*")


def upsert_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` (materialized, one row per key), replacing all matching target rows."""
    unchanged = lookup_join(target, updates.select(*keys), keys, "anti")
    return unchanged.unionByName(updates, allowMissingColumns=True)


def filter_changed_lines(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Filter the materialized, deduplicated ``updates`` to those that would change ``target``.

    Extract rows, which have no ``line_id``, are always replaced. A previously merged line is
    replaced only by a newer one, so merges are order-independent and idempotent.
    """
    version = struct("sent_at", "line_id")
    existing = target.filter(isnotnull("line_id")).select(
        *PAYMENT_KEY, version.alias("rival")
    )
    matched = materialize(
        lookup_join(existing, updates.select(*PAYMENT_KEY), PAYMENT_KEY, "semi")
    )
    joined = lookup_join(updates, matched, PAYMENT_KEY, "left")
    return joined.filter(isnull("rival") | (version > col("rival"))).drop("rival")


def compute_restatements(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize per claim month the effect of merging materialized, deduplicated ``updates``."""
    update_keys = updates.select(*PAYMENT_KEY, lit(True).alias("replaced"))
    existing = lookup_join(
        extract.select(*PAYMENT_KEY, PAID), update_keys, PAYMENT_KEY, "left"
    )
    combined = existing.unionByName(updates, allowMissingColumns=True)
    amount = finite_or_null(col(PAID))
    return (
        with_period(combined)
        .groupBy(*PERIOD)
        .agg(
            count("line_id").alias("lines_applied"),
            count("replaced").alias("records_replaced"),
            zeroifnull(F.sum(when(isnull("line_id"), amount))).alias("paid_before"),
            zeroifnull(F.sum(when(isnull("replaced"), amount))).alias("paid_after"),
        )
    )
