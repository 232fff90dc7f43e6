"""Sufficient statistics (sums and cross-products) for linear fits, their errors and correlations.

They are additive across groups, so one pass over the rows serves every fold, year or sample size.
"""

import math
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from statistics import median_low
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, lit

_ORIGIN_ROWS = 25


@dataclass(frozen=True)
class Moments:
    """Cross-product sums of ``(1, *(columns - origin))``, and the range of each column."""

    origin: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_row(cls, row: Row, origin: np.ndarray) -> Self:
        """Build moments from a row returned by ``sum_products``."""
        return cls(
            origin,
            to_symmetric_matrix(row.products),
            np.array(row.low),
            np.array(row.high),
        )

    @classmethod
    def combine(cls, partials: Iterable[Self]) -> Self | None:
        """Merge the moments of disjoint groups from the same pass. Return None for empty input."""
        partials = list(partials)
        if not partials:
            return None
        return cls(
            partials[0].origin,
            np.sum([moments.products for moments in partials], axis=0),
            np.min([moments.low for moments in partials], axis=0),
            np.max([moments.high for moments in partials], axis=0),
        )

    @property
    def count(self) -> int:
        """The number of rows."""
        return round(self.products[0, 0])

    @property
    def mean(self) -> np.ndarray:
        """The mean of each column."""
        return self.origin + self.products[0, 1:] / self.products[0, 0]

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix (centred cross-product sums), exactly 0 for a constant column."""
        sums = self.products[0, 1:]
        centred = self.products[1:, 1:] - np.outer(sums, sums) / self.products[0, 0]
        return centred * np.outer(self.varies, self.varies)

    @property
    def varies(self) -> np.ndarray:
        """A boolean mask of the non-constant columns."""
        return self.low < self.high

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        scatter = self.scatter
        if min(scatter[i, i], scatter[j, j]) <= 0:
            return None
        return float(
            np.clip(scatter[i, j] / np.sqrt(scatter[i, i] * scatter[j, j]), -1, 1)
        )


def product_pairs(num_columns: int) -> list[tuple[int, int]]:
    """Return the pair of factor indexes for each entry of ``products``.

    Factor 0 is the constant 1, so entry 0 is the row count and entry ``i``, up to ``num_columns``,
    is the sum of factor ``i``.
    """
    return [(i, j) for i in range(num_columns + 1) for j in range(i, num_columns + 1)]


def to_symmetric_matrix(products: Sequence[float]) -> np.ndarray:
    """Build a symmetric matrix from upper-triangular entries in ``product_pairs`` order."""
    size = math.isqrt(2 * len(products))
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = products
    return upper + np.triu(upper, 1).T


def estimate_origin(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Estimate an origin near the data to limit precision loss. Any origin is mathematically valid."""
    sample_rows = df.select(*columns).take(_ORIGIN_ROWS)
    return np.array(
        [median_low(values) for values in zip(*sample_rows)] or [0] * len(columns),
        float,
    )


def sum_products(
    df: DataFrame, columns: Sequence[str], origin: np.ndarray, group_key: Column | str
) -> DataFrame:
    """Aggregate each group into ``products``, ``low`` and ``high`` arrays. Values must be non-null."""
    factors = [
        "1D",
        *(f"(`{name}` - {float(shift)!r}D)" for name, shift in zip(columns, origin)),
    ]
    products = (
        f"sum({factors[i]} * {factors[j]})" for i, j in product_pairs(len(columns))
    )
    return df.groupBy(group_key).agg(
        sql_array(products).alias("products"),
        sql_array(f"min({factor})" for factor in factors[1:]).alias("low"),
        sql_array(f"max({factor})" for factor in factors[1:]).alias("high"),
    )


def collect_moments_by_segment(
    df: DataFrame, columns: Sequence[str], segment: Column
) -> dict[Hashable, Moments]:
    """Collect each segment's moments. ``segment`` must have low cardinality, such as a fold id."""
    origin = estimate_origin(df, columns)
    totals_df = sum_products(df, columns, origin, segment.alias("segment"))
    return {row.segment: Moments.from_row(row, origin) for row in totals_df.collect()}


def collect_overall_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Collect the moments of the whole DataFrame, or return None if it is empty."""
    return collect_moments_by_segment(df, columns, lit(True)).get(True)


def sql_array(expressions: Iterable[str]) -> Column:
    """Build an array from SQL strings, which is much faster than the Column API for dozens of terms."""
    return expr(f"array({', '.join(expressions)})")
