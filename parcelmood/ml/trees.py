"""Array-backed regression trees and the per-task gradient histograms used to train them."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "bins binary, labels binary, draws binary, margins binary"
BIN_TYPE = np.uint16
_BLOCK_TYPES = (BIN_TYPE, np.uint8, np.uint64, np.float64)
# Features are bundled into one column as long as their bin combinations fit in a byte.
_BUNDLE_CODES = 256
# Maximum number of histogram cells that a task caches from one tree level for the next.
_KEPT_CELLS = 2**21
# Rows accumulated per chunk, sized to keep their histogram cells in the CPU cache.
_ROWS_AT_ONCE = 1024


class Tree(NamedTuple):
    """A tree as per-node arrays. Rows above `threshold` go to node `left + 1`; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    levels: int

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.left == np.arange(len(self.left)))

    def leaf_of(self, matrix: np.ndarray) -> np.ndarray:
        return self.descend(matrix, np.zeros(len(matrix), np.intp), self.levels)

    def descend(self, matrix: np.ndarray, nodes: np.ndarray, levels: int) -> np.ndarray:
        """Return the node that each row reaches after descending `levels` levels from `nodes`."""
        if matrix.flags.f_contiguous:
            flat_values = matrix.ravel("F")
            row_stride = 1
            column_stride = len(matrix)
        else:
            flat_values = matrix.ravel()
            row_stride = matrix.shape[1]
            column_stride = 1
        row_starts = np.arange(len(matrix)) * row_stride
        offsets = self.feature * np.intp(column_stride)
        # All indices are in range; mode="wrap" is used because it has the cheapest bounds check.
        for _ in range(levels):
            values = flat_values.take(
                row_starts + offsets.take(nodes, mode="wrap"), mode="wrap"
            )
            nodes = self.left.take(nodes, mode="wrap") + (
                values > self.threshold.take(nodes, mode="wrap")
            )
        return nodes


class GrowingTree(NamedTuple):
    """A partially built tree, the `nodes` to split next, and its feature (`columns`) and row subsamples.

    A row is sampled if its random draw, hashed with `scrambler`, is at most `draw_limit`.
    """

    tree: Tree
    nodes: np.ndarray
    columns: np.ndarray
    scrambler: np.uint64
    draw_limit: np.uint64

    def has_drawn(self, draws: np.ndarray) -> np.ndarray:
        return draws * self.scrambler <= self.draw_limit


class TrainingBlock(NamedTuple):
    """A few thousand training rows, serialized as a single row of `BLOCK_SCHEMA`."""

    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    margins: np.ndarray

    def after(self, trees: Iterable[Tree]) -> TrainingBlock:
        return self._replace(margins=self.margins + predict_margins(trees, self.bins))

    def derivatives(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the log loss gradient (real part) and Hessian (imaginary part), so one operation sums both."""
        probability = (1 + np.tanh(self.margins[row_indices] / 2)) / 2
        return (
            probability
            - self.labels[row_indices]
            + 1j * (probability * (1 - probability))
        )

    def packed(self) -> pa.RecordBatch:
        columns = [
            [array.astype(dtype).tobytes()] for array, dtype in zip(self, _BLOCK_TYPES)
        ]
        return pa.record_batch(columns, names=self._fields)

    @classmethod
    def unpacked(cls, row: Iterable[bytes]) -> TrainingBlock:
        bins, labels, *rest = map(np.frombuffer, row, _BLOCK_TYPES)
        return cls(bins.reshape(len(labels), -1), labels, *rest)


class FeatureBundles(NamedTuple):
    """Low-cardinality features packed into one code per row, so that they are read and aggregated together.

    `of_feature` maps each feature to its bundle, and `bin_of` maps a feature and bundle code to a bin index.
    """

    of_feature: np.ndarray
    bin_of: np.ndarray

    @classmethod
    def of(cls, bin_offsets: np.ndarray, bin_count: int) -> FeatureBundles:
        """Assign features to bundles using first-fit decreasing on their bin counts."""
        cardinalities = np.diff(bin_offsets, append=bin_count)
        codes = np.arange(max(_BUNDLE_CODES, cardinalities.max()))
        bundle_ids = np.zeros_like(cardinalities)
        strides = np.ones_like(cardinalities)
        bundle_sizes = np.ones_like(cardinalities)
        for feature in np.argsort(-cardinalities, kind="stable"):
            bundle = np.argmax(bundle_sizes * cardinalities[feature] <= len(codes))
            bundle_ids[feature], strides[feature] = bundle, bundle_sizes[bundle]
            bundle_sizes[bundle] *= cardinalities[feature]
        return cls(
            bundle_ids,
            (
                bin_offsets[:, None]
                + codes // strides[:, None] % cardinalities[:, None]
            ).astype(BIN_TYPE),
        )

    @classmethod
    def one_each(cls, width: int, bin_count: int) -> FeatureBundles:
        """Create one bundle per feature, using its bin indices as the codes."""
        return cls(np.arange(width), np.tile(np.arange(bin_count), (width, 1)))

    @property
    def code_count(self) -> int:
        return self.bin_of.shape[1]

    def coded(self, block: TrainingBlock) -> TrainingBlock:
        """Return the block with its per-feature bin indices encoded as one column of codes per bundle."""
        codes = np.zeros(
            (len(block.bins), self.of_feature.max() + 1),
            np.min_scalar_type(self.code_count - 1),
            "F",
        )
        for bundle, code_to_bin, feature_bins in zip(
            self.of_feature, self.bin_of, block.bins.T
        ):
            bin_to_code = np.unique(code_to_bin, return_index=True)[1].astype(
                codes.dtype
            )
            codes[:, bundle] += bin_to_code.take(feature_bins - code_to_bin[0])
        return block._replace(bins=codes)

    def leaf_of(self, tree: Tree, codes: np.ndarray) -> np.ndarray:
        transitions = (
            tree.left[:, None] + (self.bin_of[tree.feature] > tree.threshold[:, None])
        ).ravel()
        flat_codes = codes.ravel("F")
        offsets = self.of_feature[tree.feature] * len(codes)
        row_indices = np.arange(len(codes))
        nodes = np.zeros(len(codes), np.intp)
        for _ in range(tree.levels):
            row_codes = flat_codes.take(
                row_indices + offsets.take(nodes, mode="wrap"), mode="wrap"
            )
            nodes = transitions.take(nodes * self.code_count + row_codes, mode="wrap")
        return nodes

    def after(self, block: TrainingBlock, trees: Iterable[Tree]) -> TrainingBlock:
        """Add the trees' predictions to the margins, like `TrainingBlock.after` but for a bundle-encoded block."""
        margin_deltas = sum(
            tree.value[self.leaf_of(tree, block.bins)] for tree in trees
        )
        return block._replace(margins=block.margins + margin_deltas)


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[TrainingBlock]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield TrainingBlock.unpacked(scalar.as_buffer() for scalar in row)


def concat_blocks(blocks: Iterable[TrainingBlock]) -> Iterator[TrainingBlock]:
    """Concatenate a partition's blocks into one with column-major bins. An empty partition yields nothing."""
    field_arrays = list(zip(*blocks))
    if field_arrays:
        bins, *rest = map(np.concatenate, field_arrays)
        yield TrainingBlock(np.asfortranarray(bins), *rest)


def predict_margins(trees: Iterable[Tree], matrix: np.ndarray) -> np.ndarray:
    """Return the trees' total contribution to the log odds of each row."""
    return sum(
        (tree.value[tree.leaf_of(matrix)] for tree in trees), np.zeros(len(matrix))
    )


def predict_means_by_depth(
    trees: Sequence[Tree], depths: Sequence[int], matrix: np.ndarray
) -> np.ndarray:
    """Return each row's mean prediction with the trees truncated at each of `depths`, which must be ascending."""
    sums = np.zeros((len(depths), len(matrix)))
    for tree in trees:
        nodes = np.zeros(len(matrix), np.intp)
        for depth_sums, levels in zip(sums, np.diff(depths, prepend=0)):
            active_rows = np.flatnonzero(tree.left.take(nodes) != nodes)
            if len(active_rows) > 0.75 * len(nodes):
                nodes = tree.descend(matrix, nodes, levels)
            elif len(active_rows):
                nodes[active_rows] = tree.descend(
                    matrix.take(active_rows, axis=0), nodes[active_rows], levels
                )
            depth_sums += tree.value.take(nodes)
    return sums.T / len(trees)


def rank_encode_trees(
    trees: Sequence[Tree], width: int
) -> tuple[list[Tree], list[np.ndarray]]:
    """Return the trees with rank-encoded thresholds, and each feature's cut points (its distinct thresholds).

    The returned trees expect input encoded by `rank_encode_features` with the same cut points.
    """
    features = np.concatenate([tree.feature for tree in trees])
    thresholds = np.concatenate([tree.threshold for tree in trees])
    ranks = np.zeros(len(features), np.intp)
    cut_points = []
    for feature in range(width):
        feature_mask = features == feature
        unique_thresholds, ranks[feature_mask] = np.unique(
            thresholds[feature_mask], return_inverse=True
        )
        cut_points.append(unique_thresholds)
    ranks_by_tree = np.split(
        ranks.astype(_rank_dtype(cut_points)),
        np.cumsum([len(tree.left) for tree in trees]),
    )
    return [
        tree._replace(threshold=tree_ranks)
        for tree, tree_ranks in zip(trees, ranks_by_tree)
    ], cut_points


def rank_encode_features(
    cut_points: Sequence[np.ndarray], matrix: np.ndarray
) -> np.ndarray:
    """Encode each value as the number of its feature's cut points that it exceeds, or 0 for NaN.

    With single-byte ranks, a batch fits in the CPU cache.
    """
    return np.column_stack(
        list(map(np.searchsorted, cut_points, np.fmax(matrix, -np.inf).T))
    ).astype(_rank_dtype(cut_points))


def _rank_dtype(cut_points: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, cut_points)))


def compute_gradient_histogram(
    block: TrainingBlock,
    growing_tree: GrowingTree,
    default_bins: np.ndarray,
    bin_count: int,
    bundles: FeatureBundles | None = None,
) -> np.ndarray:
    """Sum the log loss gradients and Hessians by bin for each node to be split, with the total in the last cell.

    The block holds bundle codes if `bundles` is given, and bin indices otherwise. Only the tree's sampled features
    are aggregated. Each feature's default bin is left at 0, as it can be derived from the total.
    """
    tree, nodes, columns, *_ = growing_tree
    bundles = bundles or FeatureBundles.one_each(len(default_bins), bin_count)
    positions = _node_positions(tree, nodes)[bundles.leaf_of(tree, block.bins)]
    row_indices = np.flatnonzero((positions >= 0) & growing_tree.has_drawn(block.draws))
    derivatives = block.derivatives(row_indices)
    code_offsets = positions[row_indices] * bundles.code_count
    sums = np.zeros((len(nodes), bin_count + 1), complex)
    cell_offsets = np.arange(len(nodes))[:, None] * (bin_count + 1)
    for bundle in np.unique(bundles.of_feature[columns]):
        sums_by_code = np.zeros(len(nodes) * bundles.code_count, complex)
        np.add.at(
            sums_by_code,
            code_offsets + block.bins[:, bundle].take(row_indices, mode="wrap"),
            derivatives,
        )
        sums[:, -1] = sums_by_code.reshape(len(nodes), -1).sum(axis=1)
        for feature in columns[bundles.of_feature[columns] == bundle]:
            np.add.at(
                sums.ravel(),
                (cell_offsets + bundles.bin_of[feature]).ravel(),
                sums_by_code,
            )
    sums[:, default_bins.astype(np.intp)] = 0
    return np.array([sums.real, sums.imag])


def sparse_histogram_indices(
    bins: np.ndarray, default_bins: np.ndarray, bin_count: int
) -> np.ndarray:
    """Return the histogram cells that each row updates: non-default bins, default bins as padding, and the total."""
    is_default = bins == default_bins
    feature_indices = np.argsort(is_default, axis=1, kind="stable")[
        :, : (~is_default).sum(axis=1).max()
    ]
    cell_indices = np.full(
        (len(bins), feature_indices.shape[1] + 1), bin_count, BIN_TYPE
    )
    cell_indices[:, :-1] = np.take_along_axis(bins, feature_indices, axis=1)
    return cell_indices


class TreeHistograms:
    """Level-wise `compute_gradient_histogram` for one tree, for a task that keeps its rows in memory between passes.

    Rows resume traversal from their current node. Only the smaller of two siblings is aggregated; the other
    is derived from their parent by histogram subtraction.
    """

    def __init__(
        self,
        block: TrainingBlock,
        cell_indices: np.ndarray,
        growing_tree: GrowingTree,
        bin_count: int,
    ) -> None:
        self._bins = block.bins
        self._cells = cell_indices
        self._width = bin_count + 1
        self._rows = np.flatnonzero(growing_tree.has_drawn(block.draws))
        self._derivatives = block.derivatives(self._rows)
        self._reached = np.zeros(len(self._rows), np.intp)
        self._level = 1
        self._sums_here: dict[int, np.ndarray] = {}
        self._sums_of_pair: dict[int, np.ndarray] = {}

    def of(self, growing_tree: GrowingTree) -> np.ndarray:
        tree = growing_tree.tree
        nodes = growing_tree.nodes
        if tree.levels > self._level:
            self._step_down(tree)
        # Left children have odd node indices.
        left_nodes = (nodes - 1) | 1
        node_sizes = np.bincount(self._reached, minlength=len(tree.left))
        is_parent_cached = [left in self._sums_of_pair for left in left_nodes.tolist()]
        nodes_to_scan = np.where(
            is_parent_cached,
            left_nodes + (node_sizes[left_nodes + 1] < node_sizes[left_nodes]),
            nodes,
        )
        unique_nodes, positions = np.unique(nodes_to_scan, return_inverse=True)
        sums = self._count(
            _node_positions(tree, unique_nodes).take(self._reached), len(unique_nodes)
        ).take(positions, axis=1)
        for position in np.flatnonzero(nodes_to_scan != nodes):
            np.subtract(
                self._sums_of_pair[left_nodes[position]],
                sums[:, position],
                out=sums[:, position],
            )
        if (len(self._sums_here) + len(nodes)) * self._width <= _KEPT_CELLS:
            self._sums_here.update(zip(nodes.tolist(), sums.swapaxes(0, 1)))
        return sums

    def _step_down(self, tree: Tree) -> None:
        left_children = tree.left.take(self._reached)
        is_active = left_children != self._reached
        if np.count_nonzero(is_active) < 0.75 * len(left_children):
            arrays = self._rows, self._derivatives, self._reached, left_children
            self._rows, self._derivatives, self._reached, left_children = (
                array[is_active] for array in arrays
            )
        row_bins = self._bins.ravel("F").take(
            (tree.feature * len(self._bins)).take(self._reached) + self._rows
        )
        self._reached, self._level = (
            left_children + (row_bins > tree.threshold.take(self._reached)),
            tree.levels,
        )
        self._sums_of_pair, self._sums_here = {
            tree.left[node]: sums for node, sums in self._sums_here.items()
        }, {}

    def _count(self, positions: np.ndarray, node_count: int) -> np.ndarray:
        sums = np.zeros(node_count * self._width, complex)
        selected_rows = np.flatnonzero(positions >= 0)
        for start in range(0, len(selected_rows), _ROWS_AT_ONCE):
            chunk = selected_rows[start : start + _ROWS_AT_ONCE]
            cell_indices = (
                self._cells.take(self._rows[chunk], axis=0)
                + positions[chunk, None] * self._width
            )
            np.add.at(
                sums,
                cell_indices.ravel(),
                self._derivatives[chunk].repeat(cell_indices.shape[1]),
            )
        return np.array([sums.real, sums.imag]).reshape(2, node_count, self._width)


def _node_positions(tree: Tree, nodes: np.ndarray) -> np.ndarray:
    """Map each node of the tree to its position in `nodes`, or -1 if it is absent."""
    positions = np.full(len(tree.left), -1)
    positions[nodes] = np.arange(len(nodes))
    return positions
