"""Fitted regression trees, scored with native Spark SQL expressions."""

from collections import Counter
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from spendlab.columns import CODE_INDEX, PREDICTION

ROOT = 1
INDICATOR_THRESHOLD = 0.5

# Whole-stage codegen puts an expression into a single Java method, and beyond about this many
# nodes the JVM refuses to compile it. A higher-order function, even one that just returns 0, forces
# a fallback to expression codegen, which splits methods. This makes forest scoring five times faster.
_NODES_PER_METHOD = 100
_SPLIT_METHODS = "aggregate(array(), 0D, (total, term) -> total)"


@dataclass(frozen=True)
class Node:
    """A tree node with its training row count, mean target and, unless it is a leaf, its split.

    Rows whose ``slot`` value is at most ``threshold`` go left. ``gain`` is the reduction in
    squared error.
    """

    rows: int
    mean: float
    slot: int | None = None
    threshold: float | None = None
    gain: float = 0.0


# Nodes by id. The children of node i are 2i on the left and 2i + 1 on the right.
Tree = dict[int, Node]


@dataclass(frozen=True)
class TreeEnsemble:
    """A weighted sum of trees: a single tree, a forest or a boosted model.

    Slots index ``features`` first, then the one-hot indicators for ``code_index`` 0, 1 and so on.
    """

    features: tuple[str, ...]
    trees: tuple[Tree, ...]
    weights: tuple[float, ...]

    @property
    def iterations(self) -> int:
        """The number of trees in the ensemble."""
        return len(self.trees)

    def prediction(self) -> Column:
        """Build the prediction expression. Assumes that no feature is null."""
        terms = [
            f"{w!r}D * {self._sql(tree, ROOT)}"
            for tree, w in zip(self.trees, self.weights)
        ]
        if sum(map(len, self.trees)) > _NODES_PER_METHOD:
            terms.append(_SPLIT_METHODS)
        return expr(" + ".join(terms))

    def _sql(self, tree: Tree, node_id: int) -> str:
        node = tree[node_id]
        if node.slot is None:
            return f"{node.mean!r}D"
        if node.slot < len(self.features):
            left_condition = f"`{self.features[node.slot]}` <= {node.threshold!r}D"
        else:
            left_condition = f"{CODE_INDEX} != {node.slot - len(self.features)}"
        left = self._sql(tree, 2 * node_id)
        right = self._sql(tree, 2 * node_id + 1)
        return f"if({left_condition}, {left}, {right})"

    def score(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add a prediction column to a DataFrame whose codes are already indexed."""
        return df.withColumn(output_col, self.prediction())

    def importances(self) -> dict[int, float]:
        """Map each slot used in a split to its fraction of the total gain."""
        gains = Counter()
        for tree in self.trees:
            for node in tree.values():
                if node.slot is not None:
                    gains[node.slot] += node.gain
        total_gain = gains.total()
        return {slot: gain / total_gain for slot, gain in gains.items()}

    def first(self, num_trees: int) -> Self:
        """Return a boosted model truncated to its first ``num_trees`` trees."""
        return replace(
            self, trees=self.trees[:num_trees], weights=self.weights[:num_trees]
        )

    def pruned(self, depth: int) -> Self:
        """Prune the trees to ``depth``. For a single tree, this equals training with that limit."""
        trees = tuple(
            {
                node_id: node if node_id < 2 ** depth else Node(node.rows, node.mean)
                for node_id, node in tree.items()
                if node_id < 2 ** (depth + 1)
            }
            for tree in self.trees
        )
        return replace(self, trees=trees)
