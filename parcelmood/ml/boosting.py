"""Gradient-boosted trees with log loss, using one pass over the training data per tree level.

In each pass, every task builds gradient histograms over its rows, per node and feature bin. The histograms are
shuffled by node to reducers that merge them and choose the splits, so the driver collects one split per node.
Single-partition data needs no merging, so one task runs all passes locally. Both paths produce the
same model.

Every task also reports back to the driver, and a fit runs thousands of passes. To limit this overhead, the rows
are cached in compact form and each pass uses a few large tasks.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmood.functions.orders import LABEL
from parcelmood.ml.blocks import as_matrix
from parcelmood.ml.features import FEATURES, ROW_ID, explode_features
from parcelmood.ml.growing import Bins, BoostingParams
from parcelmood.ml.model import BoostedClassifier
from parcelmood.ml.trees import (
    BIN_TYPE,
    BLOCK_SCHEMA,
    TrainingBlock,
    FeatureBundles,
    GrowingTree,
    Tree,
    TreeHistograms,
    concat_blocks,
    compute_gradient_histogram,
    unpack,
    sparse_histogram_indices,
)
from parcelmood.operators.quantiles import equal_frequency_bins
from parcelmood.scratch import checkpoint

MAX_BINS = 64
# Below this many rows, task startup takes longer than the pass itself.
PARTITION_ROWS = 100_000
# Below this many tasks, job and shuffle overhead outweighs the gain from parallelizing a pass.
FEWEST_PARTITIONS = 4
# After feature bundling, a single task can process this many partitions quickly.
PARTITIONS_PER_TASK = 5
# Maximum number of partial per-node histograms that one task merges, unless a single node has more.
FAN_IN = 512

# Update the cached margins once this many new trees are complete.
_TREES_PER_CACHE = 4
# Reliable checkpoint interval. Recovering a lost partition replays at most this many trees.
_TREES_PER_CHECKPOINT = 16 * _TREES_PER_CACHE


@dataclass(frozen=True)
class BinnedRows:
    """Training rows stored as reliably checkpointed `blocks` of bin indices, reusable across fits."""

    bins: Bins
    blocks: DataFrame
    prior_log_odds: float

    @classmethod
    def of(
        cls, df: DataFrame, prior_log_odds: float, max_bins: int = MAX_BINS
    ) -> BinnedRows:
        """Bin rows that have a `row_id`, a label and no missing `features`, preserving their partitioning."""
        bins = _fit_bins(df, max_bins)
        starts = bins.starts
        edges = np.split(bins.edges, bins.starts[1:])

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bin_indices = starts + np.column_stack(
                    list(map(np.searchsorted, edges, as_matrix(batch[FEATURES]).T))
                )
                margins = np.full(len(bin_indices), prior_log_odds)
                yield TrainingBlock(
                    bin_indices,
                    batch[LABEL].to_numpy(),
                    batch["draw"].to_numpy(),
                    margins,
                ).packed()

        hashed = df.select(FEATURES, LABEL, F.xxhash64(ROW_ID).alias("draw"))
        return cls(
            bins, checkpoint(hashed.mapInArrow(to_blocks, BLOCK_SCHEMA)), prior_log_odds
        )

    def in_tasks(self, count: int) -> BinnedRows:
        """Return a copy coalesced so that each pass uses at most `count` tasks."""
        return replace(self, blocks=self.blocks.coalesce(count))

    def fit(self, params: BoostingParams) -> BoostedClassifier:
        partitions = self.blocks.rdd.getNumPartitions()
        trees, gains = (
            self._grow_in_place(params)
            if partitions == 1
            else self._grow_by_jobs(params, partitions)
        )
        return BoostedClassifier(
            list(map(self.bins.on_raw_features, trees)),
            self.prior_log_odds,
            gains.tolist(),
        )

    def _grow_by_jobs(
        self, params: BoostingParams, partitions: int
    ) -> tuple[list[Tree], np.ndarray]:
        # Use RDDs because DataFrame query planning takes longer than a pass, and a fit runs thousands of passes.
        cached_rdds, num_applied = [
            _bundle_features(self.blocks.rdd, self.bins).cache()
        ], 0

        def find_splits(
            completed_trees: Sequence[Tree], current_tree: GrowingTree
        ) -> np.ndarray:
            nonlocal num_applied
            if len(completed_trees) - num_applied >= _TREES_PER_CACHE:
                cached_rdds.append(
                    _after(cached_rdds[-1], completed_trees[num_applied:]).cache()
                )
                num_applied = len(completed_trees)
                if num_applied % _TREES_PER_CHECKPOINT == 0:
                    cached_rdds[-1].checkpoint()
            splits = _find_best_splits(
                cached_rdds[-1],
                partitions,
                completed_trees[num_applied:],
                current_tree,
                self.bins,
                params,
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            return splits

        try:
            return params.grow(self.bins, find_splits)
        finally:
            for blocks in cached_rdds:
                blocks.unpersist()

    def _grow_in_place(self, params: BoostingParams) -> tuple[list[Tree], np.ndarray]:
        bins = self.bins

        def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (block,), histograms = concat_blocks(unpack(batches)), None
            histogram_indices = sparse_histogram_indices(
                block.bins, bins.usual, len(bins.edges)
            )

            def find_splits(
                completed_trees: Sequence[Tree], current_tree: GrowingTree
            ) -> np.ndarray:
                nonlocal block, histograms
                if current_tree.tree.levels == 1:
                    block = block.after(completed_trees[-1:])
                    histograms = TreeHistograms(
                        block, histogram_indices, current_tree, len(bins.edges)
                    )
                return params.best_splits(
                    histograms.of(current_tree), current_tree.columns, bins
                )

            trees, gains = params.grow(bins, find_splits)
            yield pa.record_batch(
                {"grown": [pickle.dumps((list(map(tuple, trees)), gains))]}
            )

        trees, gains = pickle.loads(
            self.blocks.mapInArrow(grow, "grown binary").collect()[0].grown
        )
        return list(map(Tree._make, trees)), gains


def partition_count(row_count: int, partition_rows: int) -> int:
    """Return the number of partitions to train on, or 1 if the rows fill fewer than `FEWEST_PARTITIONS`."""
    partitions = math.ceil(row_count / partition_rows)
    return partitions if partitions >= FEWEST_PARTITIONS else 1


def task_count(partitions: int) -> int:
    """Return the number of tasks per pass for the given partition count."""
    return min(
        partitions, max(FEWEST_PARTITIONS, math.ceil(partitions / PARTITIONS_PER_TASK))
    )


def _fit_bins(df: DataFrame, max_bins: int) -> Bins:
    bin_rows = sorted(
        equal_frequency_bins(
            explode_features(df), "value", max_bins, ["position"]
        ).collect()
    )
    if len(bin_rows) > np.iinfo(BIN_TYPE).max:
        raise ValueError(
            f"The features need {len(bin_rows)} bins, more than a block can number"
        )
    feature, edges, row_counts = map(np.array, zip(*bin_rows))
    starts = np.unique(feature, return_index=True)[1]
    return Bins(
        feature,
        edges,
        starts,
        starts + [counts.argmax() for counts in np.split(row_counts, starts[1:])],
    )


def _bundle_features(packed_blocks: RDD, bins: Bins) -> RDD:
    """Encode each partition as a single block, paired with the feature bundles needed to decode it."""
    bundles = FeatureBundles.of(bins.starts, len(bins.edges))

    def encode(rows: Iterable[tuple]) -> Iterator[tuple]:
        for block in concat_blocks(
            bundles.coded(TrainingBlock.unpacked(row)) for row in rows
        ):
            yield tuple(bundles), tuple(block)

    return packed_blocks.mapPartitions(encode)


def _after(blocks: RDD, trees: Sequence[Tree]) -> RDD:
    """Add the predictions of `trees` to the margins of the bundled blocks."""
    return blocks.map(
        lambda pair: (
            pair[0],
            tuple(
                FeatureBundles._make(pair[0]).after(TrainingBlock._make(pair[1]), trees)
            ),
        )
    )


def _find_best_splits(
    blocks: RDD,
    partitions: int,
    pending_trees: Sequence[Tree],
    current_tree: GrowingTree,
    bins: Bins,
    params: BoostingParams,
) -> np.ndarray:
    """Find the best split for each active node in one pass, aggregating gradient histograms across partitions."""
    most_frequent_bins = bins.usual
    bin_count = len(bins.edges)
    columns = current_tree.columns
    num_groups = math.ceil(len(current_tree.nodes) / max(1, FAN_IN // partitions))

    def build_histograms(
        partition: int, bundled_blocks: Iterable[tuple]
    ) -> Iterator[tuple]:
        for bundle_fields, block_fields in bundled_blocks:
            bundles = FeatureBundles._make(bundle_fields)
            histogram = compute_gradient_histogram(
                bundles.after(TrainingBlock._make(block_fields), pending_trees),
                current_tree,
                most_frequent_bins,
                bin_count,
                bundles,
            )
            yield from (
                ((group, partition), part)
                for group, part in enumerate(
                    np.array_split(histogram, num_groups, axis=1)
                )
            )

    def choose_splits(partial_histograms: Iterable[tuple]) -> Iterator[tuple]:
        # Sort so the floating-point sums are deterministic regardless of shuffle order.
        for group, parts in groupby(
            sorted(partial_histograms, key=lambda entry: entry[0]),
            lambda entry: entry[0][0],
        ):
            yield group, params.best_splits(
                sum(part for _, part in parts), columns, bins
            )

    by_group = blocks.mapPartitionsWithIndex(build_histograms).partitionBy(
        num_groups, lambda key: key[0]
    )
    splits_by_group = by_group.mapPartitions(choose_splits).collectAsMap()
    return np.concatenate([splits_by_group[group] for group in range(num_groups)])
