"""Prediction errors, regression metrics and the outlier rule shared by the reports."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, stddev_samp, try_divide, var_pop, when

from spendlab.columns import LABEL, PREDICTION

# Values more than this many standard deviations above the mean are outliers.
SIGMAS = 2.0


def residual(actual: str = LABEL, predicted: str = PREDICTION) -> Column:
    """Return actual minus predicted; positive means under-prediction."""
    return col(actual) - col(predicted)


def percent_error(actual: str, predicted: str) -> Column:
    """Return predicted minus actual as a percentage of actual, or null if actual is 0."""
    return 100 * try_divide(col(predicted) - col(actual), col(actual))


def rmse(actual: str = LABEL, predicted: str = PREDICTION) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(_mean_squared_error(actual, predicted))


def r_squared(actual: str = LABEL, predicted: str = PREDICTION) -> Column:
    """Return an aggregate expression for R-squared, null if the actual values are constant.

    It is negative for a model worse than the mean, so it is not a squared correlation.
    """
    unexplained_fraction = try_divide(
        _mean_squared_error(actual, predicted), var_pop(actual)
    )
    return when(varies(actual), 1 - unexplained_fraction)


def _mean_squared_error(actual: str, predicted: str) -> Column:
    error = residual(actual, predicted)
    return avg(error * error)


def varies(column: str) -> Column:
    """Return an aggregate expression that checks for more than one distinct value.

    Variance is unreliable here: rounding error can make it nonzero for a constant column.
    """
    return F.min(column) < F.max(column)


def high_threshold(
    column: str, sigmas: float = SIGMAS, over: WindowSpec | None = None
) -> Column:
    """Aggregate a group, or a window, to its mean plus ``sigmas`` sample deviations."""
    mean = avg(column)
    stddev = stddev_samp(column)
    if over is not None:
        mean, stddev = mean.over(over), stddev.over(over)
    return mean + sigmas * stddev


def exceeds_threshold(
    value: Column, threshold: Column, tolerance: float = 1e-9
) -> Column:
    """Check whether a value exceeds the threshold by more than the floating-point tolerance."""
    return value - threshold > tolerance


def threshold_flag(value: Column, threshold: Column) -> Column:
    """Return 1 if the value exceeds the threshold, else 0 (including when either is null)."""
    return when(exceeds_threshold(value, threshold), 1).otherwise(0)
