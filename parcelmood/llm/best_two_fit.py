"""Best-two-fit bin packing (Friesen and Langston, 1991) on a histogram of item lengths.

Items of equal length are interchangeable, so each packing pattern is computed once and reused while enough
items remain. Time and memory depend on the bin capacity rather than the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A pattern shared by `bins` identical bins. `items` maps item length to count per bin, longest first."""

    items: dict[int, int]
    bins: int


def best_two_fit(histogram: np.ndarray) -> Iterator[PackingPattern]:
    """Pack `histogram[n]` items of each length n >= 1 into bins of capacity `len(histogram) - 1`."""
    unpacked = histogram.astype(np.int64)
    capacity = len(histogram) - 1
    while unpacked.any():
        remaining = unpacked.copy()
        free_space = _fill_greedily(remaining, capacity)
        remaining_before_swap = remaining.copy()
        in_bin = unpacked - remaining
        min_length = int(np.flatnonzero(in_bin)[0])
        pair = (
            _find_best_pair(remaining, free_space + min_length)
            if free_space and in_bin.sum() > 1
            else ()
        )
        if sum(pair) > min_length:
            np.subtract.at(remaining, list(pair), 1)
            remaining[min_length] += 1
            _fill_greedily(remaining, free_space + min_length - sum(pair))
            in_bin = unpacked - remaining
        lengths = np.flatnonzero(in_bin)[::-1]
        # The pattern repeats as long as every item considered for this bin is still available.
        num_bins = 1 + int(
            (
                np.minimum(remaining_before_swap, remaining)[lengths] // in_bin[lengths]
            ).min()
        )
        unpacked -= num_bins * in_bin
        yield PackingPattern(
            dict(zip(lengths.tolist(), in_bin[lengths].tolist())), num_bins
        )


def _fill_greedily(remaining: np.ndarray, free_space: int) -> int:
    """Repeatedly remove the longest item that fits from `remaining` in place, and return the unused space."""
    while (candidates := np.flatnonzero(remaining[: free_space + 1])).size:
        length = int(candidates[-1])
        count = min(int(remaining[length]), free_space // length)
        remaining[length] -= count
        free_space -= count * length
    return free_space


def _find_best_pair(remaining: np.ndarray, capacity: int) -> tuple[int, ...]:
    """Return the pair that best fills `capacity`, or (). Ties go to the most balanced pair to conserve short items."""
    lengths = np.repeat(np.arange(capacity), np.minimum(remaining[:capacity], 2))
    pair_indices = (
        np.minimum(
            np.searchsorted(lengths, capacity - lengths, "right"),
            np.arange(len(lengths)),
        )
        - 1
    )
    totals = np.where(pair_indices >= 0, lengths + lengths[pair_indices], 0)
    if not totals.any():
        return ()
    best_idx = totals.argmax()
    return int(lengths[best_idx]), int(lengths[pair_indices[best_idx]])
