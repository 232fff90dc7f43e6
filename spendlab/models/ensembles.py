"""Tree models: decision tree, random forest and gradient-boosted trees.

Rows are sampled by hashing the seed and row ID, so training is deterministic across clusters and
after executor loss.
"""

import hashlib
import math
from dataclasses import replace

from pyspark.sql.functions import col, lit

from spendlab.columns import LABEL, ROW_ID
from spendlab.functions.buckets import SEED, uniform_hash
from spendlab.models.binning import BinnedRows
from spendlab.models.blocks import EVERY_ROW_ONCE, RowSampling
from spendlab.models.growing import Grower
from spendlab.models.trees import TreeEnsemble
from spendlab.sources.workspace import cached

# With a Poisson mean of at most 1, the probability of sampling a row more often is below 1e-14.
_MOST_DRAWS = 16


def fit_tree(train: BinnedRows, depth: int = 5, min_leaf: int = 10) -> TreeEnsemble:
    """Fit a single decision tree on all training rows."""
    trees = Grower(train, depth, min_leaf).grow([EVERY_ROW_ONCE])
    return TreeEnsemble(train.features, trees, (1.0,))


def fit_forest(
    train: BinnedRows,
    trees: int = 10,
    depth: int = 5,
    subsample: float = 0.3,
    feature_share: float = 1 / 3,
    seed: int = SEED,
) -> TreeEnsemble:
    """Fit a random forest, sampling a ``subsample`` fraction of rows with replacement per tree."""
    _check_subsample(subsample)
    samplings = [
        _bootstrap_sampling(seed, tree_index, subsample) for tree_index in range(trees)
    ]
    fitted_trees = Grower(train, depth, feature_share=feature_share, seed=seed).grow(
        samplings
    )
    return TreeEnsemble(train.features, fitted_trees, (1 / trees,) * trees)


def fit_boosted(
    train: BinnedRows,
    rounds: int = 5,
    depth: int = 3,
    subsample: float = 0.1,
    step: float = 0.1,
    seed: int = SEED,
) -> TreeEnsemble:
    """Fit gradient-boosted trees with squared loss, each on a new ``subsample`` of the rows.

    As in MLlib, the first tree fits the label and has weight 1. Each later tree fits the negative
    gradient of the loss (twice the residual) and is weighted by the learning rate ``step``. Each
    round's sample and residuals are computed once and reused at every tree level. Sampling
    preserves partitioning, so each task reads only one partition, even when recomputing a lost
    sample.
    """
    _check_subsample(subsample)
    model = TreeEnsemble(train.features, (), ())
    for round_index in range(rounds):
        sample = train.draw(
            uniform_hash(ROW_ID, lit(seed), lit(round_index)), subsample
        )
        weight = gain_scale = 1.0
        if model.trees:
            sample = sample.with_errors(2 * (col(LABEL) - model.prediction()))
            # Scale the tree's gains to match the reduction in the ensemble's squared error.
            weight, gain_scale = step, step * (1 - step)
        with cached(sample.blocks):
            (fitted_tree,) = Grower(sample, depth).grow([EVERY_ROW_ONCE])
        tree = {
            node_id: replace(node, gain=gain_scale * node.gain)
            for node_id, node in fitted_tree.items()
        }
        model = TreeEnsemble(
            train.features, (*model.trees, tree), (*model.weights, weight)
        )
    return model


def _bootstrap_sampling(seed: int, tree_index: int, subsample: float) -> RowSampling:
    """Build the Poisson bootstrap sampling parameters for one tree."""
    tree_seed = hashlib.blake2b(f"{seed}:{tree_index}".encode(), digest_size=8).digest()
    pmf = [
        math.exp(-subsample) * subsample**n / math.factorial(n)
        for n in range(_MOST_DRAWS)
    ]
    return RowSampling(
        int.from_bytes(tree_seed), [sum(pmf[: n + 1]) for n in range(_MOST_DRAWS)]
    )


def _check_subsample(subsample: float) -> None:
    if not 0 < subsample <= 1:
        raise ValueError(f"subsample must be above 0 and at most 1, not {subsample}")
