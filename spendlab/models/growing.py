"""Level-wise training of squared-error regression trees, with one Spark job per level.

Tasks pre-aggregate their rows per candidate split, Spark merges the totals and ranks the gains,
and only each node's best split is collected. A row updates one total per numeric feature and one
for its code, whereas MLlib's learner would store and scan all of its one-hot indicators.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row

from spendlab.functions.buckets import SEED
from spendlab.models.binning import BinnedRows
from spendlab.models.blocks import (
    TOTALS_SCHEMA,
    RowSampling,
    TreeRouting,
    SplitCandidates,
    split_totals,
)
from spendlab.models.trees import INDICATOR_THRESHOLD, ROOT, Node, Tree

# Routing tables have an entry for every possible node, so they double in size with each level.
MAX_DEPTH = 16

# A node's candidate splits are ranked in shards of about this size, regardless of code cardinality.
_SPLITS_PER_SHARD = 100_000

# Slot 0, bin 0 holds the whole node's totals, so it is replicated to every shard. Means within 1e-9
# differ only by rounding error. Gains are ranked in single precision, then by slot and bin, so that
# tie-breaking does not depend on summation order.
_BEST_SPLITS = """
WITH splits AS (
    SELECT tree, node, slot, bin, slot = 0 AND bin = 0 AS is_whole,
        sum(weight) AS right_weight, sum(total) AS right_total
    FROM {totals}
    GROUP BY tree, node, slot, bin
), with_node AS (
    SELECT *,
        max(if(is_whole, right_weight, NULL)) OVER node_shard AS weight,
        max(if(is_whole, right_total, NULL)) OVER node_shard AS total
    FROM splits
    LATERAL VIEW explode(if(is_whole, sequence(0L, :shards - 1), array(slot % :shards))) AS shard
    WINDOW node_shard AS (PARTITION BY tree, node, shard)
), with_gain AS (
    SELECT *,
        weight - right_weight AS left_weight,
        try_divide(total - right_total, left_weight) AS left_mean,
        right_total / right_weight AS right_mean,
        pow(left_mean - right_mean, 2) * left_weight * right_weight / weight AS gain
    FROM with_node
)
SELECT tree, node, max(weight) AS weight, max(total / weight) AS mean,
    min(struct(-float(gain), slot, bin, gain, left_weight, left_mean, right_weight, right_mean))
        FILTER (WHERE least(left_weight, right_weight) >= :min_leaf
            AND abs(left_mean - right_mean) > 1e-9) AS best
FROM with_gain
GROUP BY tree, node, shard
"""


@dataclass(frozen=True)
class Grower:
    """Grows regression trees on binned rows.

    Each node samples its own random ``feature_share`` of the slots, rounded up, and every child
    must have at least ``min_leaf`` sampled rows. Each level runs one task per partition.
    """

    train: BinnedRows
    depth: int
    min_leaf: int = 1
    feature_share: float = 1.0
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= MAX_DEPTH:
            raise ValueError(f"depth must be from 1 to {MAX_DEPTH}, not {self.depth}")
        if not 0 < self.feature_share <= 1:
            raise ValueError("feature_share must be above 0 and at most 1")

    def grow(self, row_samplings: Sequence[RowSampling]) -> tuple[Tree, ...]:
        """Grow one tree per row sample, sharing each level's Spark job across all trees."""
        # The placeholder root is kept only if a tree's sample is empty.
        trees = tuple({ROOT: Node(0, self.train.mean_label)} for _ in row_samplings)
        for _ in range(self.depth):
            tree_states = [
                (self._routes(tree), sampling, self.trials(tree_index, max(tree)))
                for tree_index, (tree, sampling) in enumerate(zip(trees, row_samplings))
            ]
            aggregate_blocks = partial(split_totals, trees=tree_states)
            totals = self.train.blocks.mapInArrow(aggregate_blocks, TOTALS_SCHEMA)
            leaves = self._best_splits(totals)
            for leaf in leaves:
                trees[leaf.tree].update(self._nodes(leaf))
            if not any(leaf.best for leaf in leaves):
                break
        return trees

    def _best_splits(self, totals: DataFrame) -> list[Row]:
        """Collect each leaf's weight, mean and ``best`` split, which is null if none is valid."""
        query_params = {
            "min_leaf": self.min_leaf,
            "shards": 1 + self.train.last_code // _SPLITS_PER_SHARD,
        }
        leaves = {}
        for shard in totals.sparkSession.sql(
            _BEST_SPLITS, query_params, totals=totals
        ).collect():
            current_best = leaves.setdefault((shard.tree, shard.node), shard).best
            if shard.best and (current_best is None or shard.best < current_best):
                leaves[shard.tree, shard.node] = shard
        return list(leaves.values())

    def _nodes(self, leaf: Row) -> Tree:
        """Return a split node and its two children, or just the leaf if it has no valid split."""
        row_count = round(leaf.weight)
        best = leaf.best
        edges = self.train.edges
        if best is None:
            return {leaf.node: Node(row_count, leaf.mean)}
        is_numeric = best.slot < len(edges)
        threshold = (
            edges[best.slot][best.bin - 1] if is_numeric else INDICATOR_THRESHOLD
        )
        # Left means are derived by subtraction, so rounding could push them out of the label range.
        means = np.clip([best.left_mean, best.right_mean], *self.train.label_range)
        left_mean, right_mean = means.tolist()
        return {
            leaf.node: Node(row_count, leaf.mean, best.slot, threshold, best.gain),
            2 * leaf.node: Node(round(best.left_weight), left_mean),
            2 * leaf.node + 1: Node(round(best.right_weight), right_mean),
        }

    def _routes(self, tree: Tree) -> TreeRouting:
        """Convert a tree's splits to a routing table over bin and code indexes."""
        edges = self.train.edges
        routes = [(node_id, 0, -1, -1) for node_id in range(max(tree) + 1)]
        for node_id, node in tree.items():
            if node.slot is None:
                continue
            if node.slot < len(edges):
                bin_edges = edges[node.slot]
                routes[node_id] = (
                    2 * node_id,
                    node.slot,
                    bin_edges.index(node.threshold) + 1,
                    len(bin_edges),
                )
            else:
                code_index = node.slot - len(edges)
                routes[node_id] = (2 * node_id, len(edges), code_index, code_index)
        return TreeRouting(max(tree).bit_length() - 1, *map(np.array, zip(*routes)))

    def trials(self, tree_index: int, last_node: int) -> SplitCandidates:
        """Sample each node's candidate slots, determined by the seed, tree index and node id."""
        num_features = len(self.train.features)
        num_codes = self.train.last_code + 1
        subset_size = math.ceil(
            round(self.feature_share * (num_features + num_codes), 9)
        )

        def sample_slots(node_id: int) -> tuple[np.ndarray, int, int, int]:
            rng = np.random.default_rng([self.seed, tree_index, node_id])
            num_numeric = rng.hypergeometric(num_features, num_codes, subset_size)
            multiplier = 0
            while math.gcd(multiplier, num_codes) != 1:
                multiplier = rng.integers(num_codes)
            numeric_mask = rng.permutation(num_features) < num_numeric
            return (
                numeric_mask,
                subset_size - num_numeric,
                multiplier,
                rng.integers(num_codes),
            )

        return SplitCandidates(
            num_codes, *map(np.array, zip(*map(sample_slots, range(last_node + 1))))
        )
