"""Candidate filtering and pair verification within a bounded tile, without emitting the pairs.

A tile compares the ``low`` part of a block with its ``high`` part, which may be the same part.
A pair that occurs in several blocks is counted only in the first one.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from spendlab.llm.batches import list_column_to_arrays

TILE_KEY = ("block", "low", "high")
TILE_PART_KEY = (*TILE_KEY, "part")
LINK_SCHEMA = "node long, root long, n_links long"

_TOKENS_PER_PRODUCT = 1024


def filter_tile_candidates(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the tile assignments of nodes with enough prefix overlap to possibly form a link.

    Here ``tokens`` holds only prefix tokens. Any other token a pair shares lies beyond the prefix
    that ends first, so that node's ``unindexed`` count bounds the remaining overlap.
    """
    left, right = _tile_side_indices(tile)
    unindexed = tile["unindexed"].to_numpy()
    prefix_overlap = count_overlaps(list_column_to_arrays(tile["tokens"]), left, right)
    max_overlap = prefix_overlap + np.maximum.outer(unindexed[left], unindexed[right])
    return tile.select(["node", *TILE_PART_KEY]).take(
        np.union1d(*_find_linked_pairs(tile, max_overlap, threshold))
    )


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked node with its connected component's root and its link count.

    The root is the smallest node reachable within the tile. Here ``tokens`` holds full token sets,
    and each link is weighted by the other node's ``copies``.
    """
    src, dst = _find_linked_pairs(
        tile,
        count_overlaps(
            list_column_to_arrays(tile["tokens"]), *_tile_side_indices(tile)
        ),
        threshold,
    )
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
    is_linked = n_links > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "root": roots[is_linked],
            "n_links": n_links[is_linked],
        }
    )


def count_overlaps(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets ``left[i]`` and ``right[j]``.

    Counts are products of indicator matrices over the elements that occur at least twice, so they
    are valid only where ``left[i] != right[j]``.
    """
    counts = np.zeros((len(left), len(right)), np.int32)
    set_ids = [
        set_id for set_id in {*left.tolist(), *right.tolist()} if len(sets[set_id])
    ]
    if len(set_ids) < 2:
        return counts
    elements = np.concatenate([sets[set_id] for set_id in set_ids])
    order = elements.argsort()
    equals_next = np.diff(elements[order]) == 0
    equals_previous = np.append(False, equals_next)
    is_shared = equals_previous | np.append(equals_next, False)
    rows = np.repeat(set_ids, [len(sets[set_id]) for set_id in set_ids])[
        order[is_shared]
    ]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    width = columns[-1] + 1 if len(columns) else 0
    for start in range(0, width, _TOKENS_PER_PRODUCT):
        entries = slice(*columns.searchsorted([start, start + _TOKENS_PER_PRODUCT]))
        indicators = np.zeros(
            (len(sets), min(_TOKENS_PER_PRODUCT, width - start)), np.float32
        )
        indicators[rows[entries], columns[entries] - start] = 1
        counts += (indicators[left] @ indicators[right].T).astype(np.int32)
    return counts


def _tile_side_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    part_ids = tile["part"].to_numpy()
    return tuple(
        np.flatnonzero(part_ids == tile[side][0].as_py()) for side in ("low", "high")
    )


def _find_linked_pairs(
    tile: pa.Table, overlap: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of pairs whose overlap meets the Jaccard threshold.

    Pairs that share an earlier block are excluded.
    """
    left, right = _tile_side_indices(tile)
    sizes = tile["n_shingles"].to_numpy()
    block = tile["block"][0].as_py()
    overlap = np.minimum(overlap, np.minimum.outer(sizes[left], sizes[right]))
    union = np.add.outer(sizes[left], sizes[right]) - overlap
    is_link = overlap * threshold.denominator >= union * threshold.numerator

    earlier_blocks = [
        blocks[blocks < block] for blocks in list_column_to_arrays(tile["blocks"])
    ]
    is_link &= count_overlaps(earlier_blocks, left, right) == 0
    rows, columns = np.nonzero(
        np.triu(is_link, 1) if np.array_equal(left, right) else is_link
    )
    return left[rows], right[columns]
