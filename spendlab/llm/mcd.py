"""Minimum covariance determinant (MCD) estimation that scales with group count and group size.

Starting from a robust estimate, each concentration step (C-step) recomputes the mean and
covariance from the fraction of a group closest to the previous estimate, which lowers the
determinant; see Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance
Determinant Estimator" (1999). Here a C-step is one aggregation over all rows: moments are summed
per narrow distance bucket (``shell``), so only a group's bucket totals, never its rows, are
gathered in a single task.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    floor,
    hypot,
    lit,
    log,
    percentile,
    rint,
)

from spendlab.operators.joins import lookup_join, measure
from spendlab.sources.workspace import stage

_MODEL_SCHEMA = (
    "group string, center array<double>, whitening array<double>, log_det double"
)

# Buckets are log-spaced, each covering about a 3% range of squared distance.
_SHELLS_PER_LOG_UNIT = 32
_LOG_DET_TOLERANCE = 0.02
# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349


def fit_mcd(
    points: DataFrame,
    noise_floors: Mapping[str, float],
    support_fraction: float = 0.75,
    min_rows: int = 100,
    max_iterations: int = 20,
) -> DataFrame:
    """Estimate the ``center`` and ``whitening`` matrix per ``group``. Features must be finite.

    ``noise_floors`` maps each feature column to a negligible standard deviation. Its square is
    added to the variance, so the covariance is invertible even if most points in a group are
    identical. ``support_fraction`` is the fraction of each group used for the estimate. Groups
    with fewer than ``min_rows`` rows are omitted.
    """
    features = list(noise_floors)
    models = stage(_robust_initial_estimates(points, noise_floors, min_rows))
    num_groups, key_bytes = measure(models.select("group"))
    model_bytes = key_bytes + num_groups * 8 * (len(features) + 2) ** 2

    products = [
        F.col(a) * F.col(b) for a, b in combinations_with_replacement(features, 2)
    ]
    moments = array(count("*"), *map(F.sum, [*features, *products])).alias("moments")
    bucket = floor(log(squared_distance(features) + 1e-6) * _SHELLS_PER_LOG_UNIT)
    ridge = np.diag(np.square(list(noise_floors.values())))
    # Consistency correction: truncating a normal distribution reduces its variance by this factor.
    cutoff = chi_square_quantile(support_fraction, len(features))
    consistency_factor = support_fraction / chi_square_cdf(cutoff, len(features) + 2)

    def run_c_step(buckets: pa.Table) -> pa.Table:
        center, covariance = _inner_moments(buckets, support_fraction, len(features))
        cholesky_factor = np.linalg.cholesky(consistency_factor * covariance + ridge)
        log_det = 2 * np.log(cholesky_factor.diagonal()).sum()
        model = {
            "group": buckets["group"][:1],
            "center": [center],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "log_det": [log_det],
            "change": [abs(log_det - buckets["log_det"][0].as_py())],
        }
        return pa.table(model)

    for _ in range(max_iterations):
        models = stage(
            lookup_join(points, models, ["group"], size=model_bytes)
            .groupBy("group", "log_det", bucket.alias("shell"))
            .agg(moments)
            .groupBy("group")
            .applyInArrow(run_c_step, f"{_MODEL_SCHEMA}, change double")
        )
        if models.filter(F.col("change") > _LOG_DET_TOLERANCE).isEmpty():
            break
    return models.select("group", "center", "whitening")


def squared_distance(features: Sequence[str]) -> Column:
    """Compute a row's squared Mahalanobis distance using its ``center`` and ``whitening``."""
    centered = [f"(`{name}` - center[{i}])" for i, name in enumerate(features)]
    dim = len(features)
    whitened = (
        " + ".join(
            f"whitening[{row * dim + col}] * {centered[col]}" for col in range(row + 1)
        )
        for row in range(dim)
    )
    return reduce(add, (expr(coordinate) ** 2 for coordinate in whitened))


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at a positive ``x``."""
    half_x = x / 2
    exponents = (dof / 2 + n for n in range(100 + int(x)))
    return sum(
        math.exp(p * math.log(half_x) - half_x - math.lgamma(p + 1)) for p in exponents
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 200.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _robust_initial_estimates(
    points: DataFrame, noise_floors: Mapping[str, float], min_rows: int
) -> DataFrame:
    """Initialize each model from the medians and IQRs of features rounded to their noise floors."""
    quartiles = [
        percentile(rint(F.col(name) / step) * step, [0.25, 0.5, 0.75]).alias(name)
        for name, step in noise_floors.items()
    ]
    whitening = [
        (
            1 / hypot((F.col(name)[2] - F.col(name)[0]) / _NORMAL_IQR, lit(step))
            if name == other
            else lit(0.0)
        )
        for name, step in noise_floors.items()
        for other in noise_floors
    ]
    return (
        points.groupBy("group")
        .agg(count("*").alias("group_rows"), *quartiles)
        .filter(F.col("group_rows") >= min_rows)
        .select(
            "group",
            array(*(F.col(name)[1] for name in noise_floors)).alias("center"),
            array(*whitening).alias("whitening"),
            lit(math.inf).alias("log_det"),
        )
    )


def _inner_moments(
    buckets: pa.Table, support_fraction: float, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of the closest rows, prorating the boundary bucket."""
    sums = np.array(buckets.sort_by("shell")["moments"].to_pylist())
    counts = sums[:, 0]
    totals = (
        np.clip((support_fraction * counts.sum() - counts.cumsum()) / counts + 1, 0, 1)
        @ sums
    )
    mean, products = np.split(totals[1:] / totals[0], [dim])
    second_moments = np.zeros((dim, dim))
    second_moments[np.triu_indices(dim)] = second_moments.T[np.triu_indices(dim)] = (
        products
    )
    return mean, second_moments - np.outer(mean, mean)
