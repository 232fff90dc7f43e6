"""Training data preparation for tree models: feature binning, block packing and caching."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, posexplode, when

from spendlab.columns import CODE_INDEX, LABEL, NUMERIC_FEATURES, ROW_ID
from spendlab.models.blocks import BLOCK_SCHEMA, pack
from spendlab.sources.workspace import cached

# Bin indices are stored in one byte.
MAX_BINS = 256

# Maps a value monotonically to a cell on a fixed grid. A cell spans at most 0.4%, and zero and each
# integer up to 4,096 get their own. About 8,000 cells cover any realistic feature.
_CELL = "signum(value) + floor(least(greatest(value, -4096), 4096)) + floor(256 * asinh(value))"


@dataclass(frozen=True)
class BinnedRows:
    """Training rows with ascending bin edges for each feature.

    Bin b covers the interval ``(edges[b - 1], edges[b]]``. The edges are the only candidate split
    thresholds.
    """

    rows: DataFrame
    features: tuple[str, ...]
    edges: list[list[float]]
    last_code: int
    mean_label: float
    label_range: tuple[float, float]

    @cached_property
    def blocks(self) -> DataFrame:
        """The training rows, binned and packed into blocks."""
        projected = self.rows.select(*self.features, CODE_INDEX, LABEL, ROW_ID)
        return projected.mapInArrow(partial(pack, edges=self.edges), BLOCK_SCHEMA)

    def draw(self, uniform_value: Column, fraction: float) -> Self:
        """Sample the rows where ``uniform_value`` is below ``fraction``, without repartitioning."""
        return replace(self, rows=self.rows.where(uniform_value < fraction))

    def with_errors(self, residuals: Column) -> Self:
        """Return a copy with the label replaced by a model's residuals."""
        rows = self.rows.withColumn(LABEL, residuals)
        return replace(
            self, rows=rows, mean_label=0.0, label_range=(-math.inf, math.inf)
        )


@contextmanager
def binned(
    train: DataFrame, features: Sequence[str] = NUMERIC_FEATURES, bins: int = 32
) -> Iterator[BinnedRows]:
    """Bin the training rows and cache them on the executors until the context exits.

    ``train`` must contain the features, ``code_index``, ``label`` and ``row_id``, and should be
    cached. Edges come from exact counts on a fixed grid, so unlike those from a quantile sketch,
    they don't depend on row or task order.
    """
    if not 2 <= bins <= MAX_BINS:
        raise ValueError(f"bins must be from 2 to {MAX_BINS}, not {bins}")
    *histograms, code_stats, label_stats = _count_cells(
        train, features, [CODE_INDEX, LABEL]
    )
    edges = [
        bin_edges(*hist[["low", "high", "rows"]].to_numpy().T, bins)
        for hist in histograms
    ]
    # There is at most one cell, so sum() returns its statistics, or zeros for empty input.
    low, high, mean = label_stats[["low", "high", "mean"]].sum()
    result = BinnedRows(
        train, tuple(features), edges, int(code_stats.high.sum()), mean, (low, high)
    )
    with cached(result.blocks):
        yield result


def bin_edges(
    lows: np.ndarray, highs: np.ndarray, counts: np.ndarray, bins: int
) -> list[float]:
    """Choose roughly equal-frequency bin edges from the midpoints between sorted grid cells."""
    midpoints = highs[:-1] / 2 + lows[1:] / 2
    if len(counts) > bins:
        # Using the gap nearest to each quantile gives a frequent value an edge on both sides.
        cdf = np.cumsum(counts)[:-1] / counts.sum()
        midpoints = midpoints[[np.abs(cdf - i / bins).argmin() for i in range(1, bins)]]
    return np.unique(midpoints).tolist()


def _count_cells(
    train: DataFrame,
    grid_columns: Sequence[str],
    summary_columns: Sequence[Column | str],
) -> list[pd.DataFrame]:
    """Compute each column's per-cell statistics in one pass, with one cell per summary column."""
    columns = [*grid_columns, *summary_columns]
    cell_stats = (
        train.select(posexplode(array(*columns)).alias("slot", "value"))
        .groupBy(
            "slot", when(col("slot") < len(grid_columns), expr(_CELL).cast("long"))
        )
        .agg(F.min("value"), F.max("value"), avg("value"), count("*"))
        .toDF("slot", "cell", "low", "high", "mean", "rows")
        .toArrow()
        .sort_by("low")
        .to_pandas()
    )
    return [cell_stats[cell_stats.slot == slot] for slot in range(len(columns))]
