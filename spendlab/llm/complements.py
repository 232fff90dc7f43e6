"""Bin packing by exact subset-sum matching, with a best-fit fallback for the remaining items."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

_MAX_PARTS = 3


class SubsetSumIndex:
    """Index of available item lengths and the subset sums of up to three items.

    ``ways[k, total]`` counts the k-item subsets with that total. A subset never needs more than
    three items of one length, so ``ways`` is only updated when a length is nearly exhausted.
    """

    def __init__(self, lengths: Sequence[int], capacity: int):
        self.available = [0] * (capacity + 1)
        self.ways = np.zeros((_MAX_PARTS + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length in lengths:
            self.put(length)

    def put(self, length: int) -> None:
        """Add one item of the given length to the index."""
        self.available[length] += 1
        if self.available[length] <= _MAX_PARTS:
            for num_parts in range(_MAX_PARTS, 0, -1):
                self.ways[num_parts, length:] += self.ways[num_parts - 1, :-length]

    def take(self, length: int) -> None:
        """Remove one item of the given length from the index."""
        self.available[length] -= 1
        if self.available[length] < _MAX_PARTS:
            for num_parts in range(1, _MAX_PARTS + 1):
                self.ways[num_parts, length:] -= self.ways[num_parts - 1, :-length]

    def take_complement(self, target: int) -> list[int] | None:
        """Remove and return the fewest lengths (at most three) summing to ``target``, or None."""
        for num_parts in range(_MAX_PARTS + 1):
            if self.ways[num_parts, target]:
                return self._take_parts(target, num_parts)
        return None

    def _take_parts(self, target: int, num_parts: int) -> list[int]:
        """Remove and return ``num_parts`` lengths that sum to ``target``.

        Prefers items of similar length, which saves the shortest items for the smallest gaps.
        """
        if num_parts == 0:
            return []
        min_len = -(-target // num_parts)
        counts = (
            self.ways[1, min_len : target + 1]
            * self.ways[num_parts - 1, target - min_len :: -1]
        )
        for length in min_len + np.flatnonzero(counts):
            self.take(length)
            # Recheck: the remaining sum may have depended on the item just removed.
            if self.ways[num_parts - 1, target - length]:
                return [int(length), *self._take_parts(target - length, num_parts - 1)]
            self.put(length)
        raise AssertionError(
            f"the index lists {num_parts} lengths that sum to {target}"
        )


def pack_lengths(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items of length 1 to ``capacity`` into bins and return each bin's item indices.

    The longest remaining item starts a bin if other items can fill the rest of it exactly.
    Otherwise it is deferred to a final best-fit pass.
    """
    index = SubsetSumIndex(lengths, capacity)
    bins = []
    residuals = []
    for length in range(capacity, 0, -1):
        while index.available[length]:
            index.take(length)
            complement = index.take_complement(capacity - length)
            if complement is None:
                residuals.append(length)
            else:
                bins.append([length, *complement])

    indices = defaultdict(list)
    for i, length in enumerate(lengths):
        indices[length].append(i)
    return [
        [indices[n].pop() for n in sizes]
        for sizes in bins + best_fit(residuals, capacity)
    ]


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each length, in order, to the bin with the least free space that can fit it."""
    bins, free_space = [], []
    for length in lengths:
        pos = bisect_left(free_space, (length, 0))
        if pos == len(free_space):
            free_space.append((capacity, len(bins)))
            bins.append([])
        remaining, bin_index = free_space.pop(pos)
        bins[bin_index].append(length)
        insort(free_space, (remaining - length, bin_index))
    return bins
