"""Task-local stage of the binary trie self-join, run on one size-bounded pair of subtries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

KEY_BITS = 64

_PAIR_BATCH_SIZE = 2**16


def budget_depths(max_distance: int) -> list[int]:
    """Return the error budget as prefix lengths: at most n of the first `result[n]` bits may differ."""
    return [
        KEY_BITS * (max_errors + 1) // (max_distance + 1)
        for max_errors in range(max_distance + 1)
    ]


def find_spanning_edges(
    keys: np.ndarray, max_distance: int, across_root: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a forest with the same connected components as all key pairs within the error budget.

    `keys` must be distinct, sorted and unsigned. With `across_root`, only pairs from opposite sides of the
    first branch node are considered.
    """
    roots = np.arange(len(keys))
    for left, right in _find_close_pairs(keys, max_distance, across_root):
        _union_sets(roots, left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(keys)))
    return keys[non_roots], keys[roots[non_roots]]


def _find_close_pairs(
    keys: np.ndarray, max_distance: int, across_root: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs depth-first in batches and yield the key indices of leaf pairs within the error budget."""
    num_branches = len(keys) - 1
    children, suffix_masks = _build_compressed_trie(keys)
    paths = np.concatenate([keys[:-1], keys])
    # Every pair of keys diverges at exactly one branch node.
    start_nodes = (
        suffix_masks.argmax(keepdims=True) if across_root else np.arange(num_branches)
    )
    stack = [children[:, start_nodes]]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIR_BATCH_SIZE:
            stack.extend(np.array_split(pairs, 2, axis=1))
            continue
        left, right = pairs
        diff_bits = (paths[left] ^ paths[right]) & ~(
            suffix_masks[left] | suffix_masks[right]
        )
        within_budget = np.ones(len(left), bool)
        for max_errors, prefix_length in enumerate(budget_depths(max_distance)):
            within_budget &= (
                np.bitwise_count(diff_bits >> (KEY_BITS - prefix_length)) <= max_errors
            )
        left = left[within_budget]
        right = right[within_budget]
        is_left_higher = suffix_masks[left] >= suffix_masks[right]
        higher = np.where(is_left_higher, left, right)
        lower = np.where(is_left_higher, right, left)
        is_leaf_pair = higher >= num_branches
        if is_leaf_pair.any():
            yield higher[is_leaf_pair] - num_branches, lower[
                is_leaf_pair
            ] - num_branches
        if not is_leaf_pair.all():
            stack.append(
                np.stack(
                    [
                        children[:, higher[~is_leaf_pair]].ravel(),
                        np.tile(lower[~is_leaf_pair], 2),
                    ]
                )
            )


def _build_compressed_trie(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the two children of each branch node and, for every node, a mask of the bits after its prefix.

    Node i is the branch between keys i and i + 1. Leaf nodes follow in key order.
    """
    suffix_masks = keys[:-1] ^ keys[1:]
    for shift in (1, 2, 4, 8, 16, 32):
        suffix_masks |= suffix_masks >> shift
    leaves = np.arange(len(keys))
    first_leaf = np.concatenate(
        [np.searchsorted(keys, keys[:-1] & ~suffix_masks), leaves]
    )
    last_leaf = np.concatenate(
        [np.searchsorted(keys, keys[:-1] | suffix_masks, "right") - 1, leaves]
    )
    # A node's parent is the lower of the two branch nodes adjacent to its key range.
    heights = np.concatenate(
        [[KEY_BITS + 1], np.bitwise_count(suffix_masks), [KEY_BITS + 1]]
    )
    left_height = heights[first_leaf]
    right_height = heights[last_leaf + 1]
    children = np.empty((2, len(suffix_masks)), np.int64)
    children[0, last_leaf[right_height < left_height]] = np.flatnonzero(
        right_height < left_height
    )
    children[1, first_leaf[left_height < right_height] - 1] = np.flatnonzero(
        left_height < right_height
    )
    return children, np.concatenate([suffix_masks, np.zeros_like(keys)])


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so every element points to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
