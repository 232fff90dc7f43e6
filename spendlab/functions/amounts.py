"""Arithmetic on amounts and counts that handles null and invalid values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p, when


def is_finite(value: Column) -> Column:
    """Return true for finite values and false for null, NaN and +/-infinity."""
    # Spark orders NaN above infinity, and simple comparisons are pushed down to the Parquet reader.
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and +/-infinity with null so that aggregates skip them."""
    return when(F.abs(value) < math.inf, value)


def safe_ratio(
    numerator: Column, denominator: Column, default: float | None = 0.0
) -> Column:
    """Return the ratio, or ``default`` if the denominator is zero, negative or null."""
    return when(denominator > 0, numerator / denominator).otherwise(default)


def clamp_min(value: Column, lower_bound: float = 0.0) -> Column:
    """Clamp values to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lower_bound).otherwise(value)


def log_target(amount: Column) -> Column:
    """Return the label used by all models: ln(1 + amount), with reversals clamped to 0."""
    return log1p(clamp_min(amount))
