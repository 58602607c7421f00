"""Split finding for gradient-boosted trees, using gradient and Hessian histograms of the log loss.

Uses the regularized second-order objective of Chen and Guestrin (2016). Trees are grown sequentially
and level-wise, so every split and leaf value accounts for all earlier trees.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from parcelmood.ml.trees import GrowingTree, Tree

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounds the size of a histogram. A level with more nodes takes several passes.
NODES_PER_PASS = 256

# Nodes per split search batch, small enough for their histograms to stay in the CPU cache.
_NODES_AT_ONCE = 16
# Gains and weight differences below this tolerance are treated as rounding errors.
_ROUNDING = 1e-6
# Sentinel threshold for leaf nodes; no value exceeds it.
_NEVER = np.inf

# A node's best split: the gain, the last bin on the left, and gradient/Hessian sums for the node and its left child.
_SPLIT = np.dtype(
    [("gain", np.float32), ("cut", np.intp), ("whole", float, 2), ("below", float, 2)]
)

SplitFinder = Callable[[Sequence[Tree], GrowingTree], np.ndarray]
"""Returns a growing tree's `best_splits` over all rows, using the margins of the completed trees."""


@dataclass(frozen=True)
class Bins:
    """Quantile bins, indexed consecutively across all features.

    `feature` and `edges` hold each bin's feature index and inclusive upper bound. `starts` and `usual` hold
    each feature's first bin and most frequent bin.
    """

    feature: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    usual: np.ndarray

    @property
    def width(self) -> int:
        return len(self.starts)

    def up_to_each(self, histogram: np.ndarray) -> np.ndarray:
        """Reconstruct the most frequent bins from the node totals and return cumulative sums within each feature."""
        node_sums = histogram[:, :, -1:]
        bin_sums = histogram[:, :, :-1].copy()
        bin_sums[:, :, self.usual] += node_sums - np.add.reduceat(
            bin_sums, self.starts, axis=2
        )
        bin_sums[:, :, self.starts[1:]] -= node_sums
        return bin_sums.cumsum(axis=2)

    def on_raw_features(self, tree: Tree) -> Tree:
        """Return the tree with its thresholds converted from bin indices to feature values."""
        thresholds = [
            _NEVER if split_bin == _NEVER else self.edges[int(split_bin)]
            for split_bin in tree.threshold
        ]
        return tree._replace(threshold=np.array(thresholds))


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `min_leaf_weight` is the minimum sum of the Hessian `p * (1 - p)` in a leaf.

    The number of leaves is unlimited unless `max_leaves` is set.
    """

    trees: int
    max_depth: int
    min_leaf_weight: float
    penalty: float
    learning_rate: float
    row_share: float
    feature_share: float
    seed: int
    max_leaves: int | None = None

    def __post_init__(self) -> None:
        max_leaves = 1 if self.max_leaves is None else self.max_leaves
        if (
            min(
                self.trees,
                self.max_depth,
                max_leaves,
                self.min_leaf_weight,
                self.penalty,
            )
            <= 0
        ):
            raise ValueError(
                f"Sizes, the leaf weight and the penalty must be positive: {self}"
            )
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_share, self.feature_share)
        ):
            raise ValueError(f"The rate and the shares must lie in (0, 1]: {self}")

    def grow(
        self, bins: Bins, find_splits: SplitFinder
    ) -> tuple[list[Tree], np.ndarray]:
        """Grow all trees and return them, with bin indices as thresholds, and the total split gain per feature."""
        rng = np.random.default_rng(self.seed)
        gains = np.zeros(bins.width)
        ensemble: list[Tree] = []
        for _ in range(self.trees):
            state = self.start_tree(rng, bins.width)
            frontier = state.nodes
            while len(frontier) and state.tree.levels < self.max_depth:
                tree = state.tree._replace(levels=state.tree.levels + 1)
                child_batches = []
                for offset in range(0, len(frontier), NODES_PER_PASS):
                    state = state._replace(
                        tree=tree, nodes=frontier[offset : offset + NODES_PER_PASS]
                    )
                    tree, children = self._split(
                        state, find_splits(ensemble, state), bins, gains
                    )
                    child_batches.append(children)
                state = state._replace(tree=tree)
                frontier = np.concatenate(child_batches)
            ensemble.append(state.tree)
        return ensemble, gains

    def start_tree(self, rng: np.random.Generator, width: int) -> GrowingTree:
        root = Tree(
            np.zeros(1, np.intp),
            np.full(1, _NEVER),
            np.zeros(1, np.intp),
            np.zeros(1),
            levels=0,
        )
        columns = np.sort(
            rng.choice(width, max(1, round(self.feature_share * width)), replace=False)
        )
        hash_multiplier = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
        return GrowingTree(
            root,
            root.leaves,
            columns,
            hash_multiplier,
            np.uint64(int(self.row_share * 2**64) - 1),
        )

    def best_splits(
        self, histogram: np.ndarray, columns: np.ndarray, bins: Bins
    ) -> np.ndarray:
        """Find each node's best split among `columns`, given the `compute_gradient_histogram` result for all rows."""
        is_sampled = np.zeros(bins.width, bool)
        is_sampled[columns] = True
        batches = np.split(
            histogram, range(_NODES_AT_ONCE, histogram.shape[1], _NODES_AT_ONCE), axis=1
        )
        return np.concatenate(
            [
                self._best_cuts(batch, is_sampled[bins.feature], bins)
                for batch in batches
            ]
        )

    def _best_cuts(
        self, histogram: np.ndarray, is_sampled: np.ndarray, bins: Bins
    ) -> np.ndarray:
        node_sums = histogram[:, :, -1:]
        left_sums = bins.up_to_each(histogram)
        right_sums = node_sums - left_sums
        is_valid = is_sampled & (
            np.minimum(left_sums[1], right_sums[1]) >= self.min_leaf_weight - _ROUNDING
        )
        # Cast to single precision so that ties do not depend on summation order.
        gain = np.where(
            is_valid,
            self._worth(left_sums) + self._worth(right_sums) - self._worth(node_sums),
            0,
        ).astype(np.float32)
        node_indices = np.arange(len(gain))
        split_bins = gain.argmax(axis=1)
        splits = np.empty(len(gain), _SPLIT)
        splits["gain"], splits["cut"] = gain[node_indices, split_bins], split_bins
        splits["whole"], splits["below"] = (
            node_sums[:, :, 0].T,
            left_sums[:, node_indices, split_bins].T,
        )
        return splits

    def _split(
        self, state: GrowingTree, splits: np.ndarray, bins: Bins, gains: np.ndarray
    ) -> tuple[Tree, np.ndarray]:
        """Apply positive-gain splits and update `gains` in place. Return the new tree and its splittable children."""
        tree, nodes = state.tree, state.nodes
        split_gains = splits["gain"]
        node_sums = splits["whole"].T
        left_sums = splits["below"].T
        max_splits = (
            None if self.max_leaves is None else self.max_leaves - len(tree.leaves)
        )
        selected = np.argsort(-split_gains, kind="stable")[:max_splits]
        selected = selected[split_gains[selected] > _ROUNDING]
        split_bins = splits["cut"][selected]
        np.add.at(gains, bins.feature[split_bins], split_gains[selected])

        children = len(tree.left) + np.arange(2 * len(selected))
        child_sums = np.stack(
            [left_sums[:, selected], (node_sums - left_sums)[:, selected]], axis=2
        ).reshape(2, -1)
        new_tree = Tree(
            np.append(tree.feature, np.zeros_like(children)),
            np.append(tree.threshold, np.full(len(children), _NEVER)),
            np.append(tree.left, children),
            np.append(tree.value, self._step(child_sums)),
            tree.levels,
        )
        new_tree.value[nodes] = self._step(node_sums)
        parents = nodes[selected]
        (
            new_tree.feature[parents],
            new_tree.threshold[parents],
            new_tree.left[parents],
        ) = (bins.feature[split_bins], split_bins, children[::2])
        return (
            new_tree,
            children[child_sums[1] >= 2 * (self.min_leaf_weight - _ROUNDING)],
        )

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction from a full Newton step, given a leaf's gradient and Hessian sums."""
        return sums[0] ** 2 / (sums[1] + self.penalty)

    def _step(self, sums: np.ndarray) -> np.ndarray:
        return -self.learning_rate * sums[0] / (sums[1] + self.penalty)
