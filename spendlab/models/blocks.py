"""Map-side tree training: packing binned rows into blocks and pre-aggregating their histograms.

This is the only model code that runs in Python on the executors. It benchmarked several times
faster than exploding each row into a Spark aggregation. Spark still merges the partial aggregates.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "bins binary, codes binary, labels binary, row_ids binary"
TOTALS_SCHEMA = "tree long, node long, slot long, bin long, weight double, total double"

_BLOCK_TYPES = (np.uint8, np.int32, np.float64, np.int64)
_BLOCK_ROWS = 250_000


class TreeRouting(NamedTuple):
    """A tree's routing rules, as arrays indexed by node ID.

    A row goes to ``left + 1`` if its value in ``column`` is between ``low`` and ``high`` inclusive,
    and to ``left`` otherwise. Leaves point to themselves.
    """

    depth: int
    left: np.ndarray
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray


class RowSampling(NamedTuple):
    """A tree's sampling parameters: a seed and the CDF of the number of times a row is sampled."""

    seed: int
    at_most: Sequence[float]


EVERY_ROW_ONCE = RowSampling(0, (0.0,))


class SplitCandidates(NamedTuple):
    """The candidate feature slots of a tree's nodes, as arrays indexed by node ID.

    ``numeric`` has one flag per feature. Each node considers the first ``count`` codes in its own
    permutation, which ``factor`` and ``shift`` define regardless of the number of codes.
    """

    num_codes: int
    numeric: np.ndarray
    count: np.ndarray
    factor: np.ndarray
    shift: np.ndarray

    def has_code(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return whether each code's indicator is a split candidate at the corresponding node."""
        return (
            self.factor[nodes] * codes + self.shift[nodes]
        ) % self.num_codes < self.count[nodes]


def pack(
    batches: Iterable[pa.RecordBatch], edges: Sequence[Sequence[float]]
) -> Iterator[pa.RecordBatch]:
    """Bin rows of ``(*features, code_index, label, row_id)`` and emit one row per block."""
    for table in _batches_to_tables(batches):
        *features, codes, labels, row_ids = (
            column.to_numpy() for column in table.columns
        )
        bins = [
            np.searchsorted(thresholds, values)
            for thresholds, values in zip(edges, features)
        ]
        arrays = map(np.asarray, (bins, codes, labels, row_ids), _BLOCK_TYPES)
        yield _record_batch(BLOCK_SCHEMA, [[array.tobytes()] for array in arrays])


def split_totals(
    batches: Iterable[pa.RecordBatch],
    trees: Sequence[tuple[TreeRouting, RowSampling, SplitCandidates]],
) -> Iterator[pa.RecordBatch]:
    """Emit the right child's weight and label sum for each candidate leaf split, once per task.

    A numeric split sends bins at or above ``bin`` right; an indicator split sends its code's rows.
    """
    histograms = (
        _compute_block_histograms(*block, trees) for block in _unpack_blocks(batches)
    )
    if (first := next(histograms, None)) is not None:
        yield from reduce(
            _merge_histograms, histograms, first
        ).combine_chunks().to_batches()


def _compute_block_histograms(
    bins: np.ndarray,
    codes: np.ndarray,
    labels: np.ndarray,
    row_ids: np.ndarray,
    trees: Sequence[tuple[TreeRouting, RowSampling, SplitCandidates]],
) -> pa.Table:
    batches = []
    for tree_index, (routing, sampling, candidates) in enumerate(trees):
        uniform_values = _hash_to_uniform(row_ids, sampling.seed)
        sample_indices = np.flatnonzero(uniform_values >= sampling.at_most[0])
        weights = np.searchsorted(
            sampling.at_most, uniform_values[sample_indices], side="right"
        ).astype(float)
        sample = np.vstack([bins.take(sample_indices, axis=1), codes[sample_indices]])
        histograms = _iter_slot_histograms(
            sample,
            _route_to_leaves(routing, sample),
            candidates,
            weights,
            weights * labels[sample_indices],
        )
        columns = [np.concatenate(column) for column in zip(*histograms)]
        batches.append(
            _record_batch(
                TOTALS_SCHEMA, [np.full_like(columns[0], tree_index), *columns]
            )
        )
    return pa.Table.from_batches(batches)


def _merge_histograms(totals: pa.Table, more: pa.Table) -> pa.Table:
    grouped = pa.concat_tables([totals, more]).group_by(
        totals.column_names[:-2], use_threads=False
    )
    sums = grouped.aggregate([("weight", "sum"), ("total", "sum")])
    return sums.rename_columns(totals.column_names)


def _iter_slot_histograms(
    values: np.ndarray,
    leaves: np.ndarray,
    candidates: SplitCandidates,
    *row_stats: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(node, slot, bin, *sums)`` for each numeric slot and then for the indicators.

    Slot 0, bin 0 holds the totals for the whole node, so it is emitted even if not a candidate.
    """
    *features, codes = values
    num_nodes = leaves.max(initial=0) + 1
    for slot, bins in enumerate(features):
        num_bins = bins.max(initial=0) + 1
        group_ids = leaves * num_bins + bins
        histograms = (
            _sum_by(group_ids, stat, num_nodes * num_bins).reshape(-1, num_bins)
            for stat in row_stats
        )
        suffix_sums = [hist[:, ::-1].cumsum(axis=1)[:, ::-1] for hist in histograms]
        emit_mask = candidates.numeric[:num_nodes, slot, None] | (
            slot + np.arange(num_bins) == 0
        )
        node, split_bin = np.nonzero(suffix_sums[0] * emit_mask)
        yield node, np.full_like(node, slot), split_bin, *(
            sums[node, split_bin] for sums in suffix_sums
        )

    is_candidate = candidates.has_code(leaves, codes)
    group_ids, keys = pd.factorize(
        codes[is_candidate].astype(np.int64) * num_nodes + leaves[is_candidate]
    )
    code, node = np.divmod(keys, num_nodes)
    yield node, len(features) + code, np.ones_like(node), *(
        _sum_by(group_ids, stat[is_candidate]) for stat in row_stats
    )


def _sum_by(group_ids: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    return np.bincount(group_ids, values, size).astype(float)


def _route_to_leaves(tree: TreeRouting, values: np.ndarray) -> np.ndarray:
    num_rows = values.shape[1]
    nodes = np.ones(num_rows, np.int64)
    rows = np.arange(num_rows)
    column_offsets = tree.column * num_rows
    for _ in range(tree.depth):
        feature_values = values.take(column_offsets[nodes] + rows)
        nodes = tree.left[nodes] + (
            (tree.low[nodes] <= feature_values) & (feature_values <= tree.high[nodes])
        )
    return nodes


def _hash_to_uniform(row_ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash row IDs to [0, 1) using the SplitMix64 mixer and its published multipliers."""
    bits = row_ids.view(np.uint64) ^ np.uint64(seed)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits >> 11) * 2.0**-53


def _batches_to_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(bins, codes, labels, row_ids)`` for each block. ``bins`` has one row per feature."""
    for batch in batches:
        for block in zip(*batch.columns):
            buffers = (scalar.as_buffer() for scalar in block)
            bins, codes, labels, row_ids = map(np.frombuffer, buffers, _BLOCK_TYPES)
            yield bins.reshape(-1, len(codes)), codes, labels, row_ids


def _record_batch(schema: str, columns: list) -> pa.RecordBatch:
    return pa.record_batch(
        columns, names=[field.split()[0] for field in schema.split(",")]
    )
