"""The NumPy steps that tasks run on bounded blocks of feature rows."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# These functions travel with the tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DISTANCE_BATCH_SIZE = 2**18


def as_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long arrays as a matrix."""
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def positive_class_scores(outputs: Sequence) -> np.ndarray:
    """Column 1 of the first of a model's outputs that has class columns, or else the first output itself."""
    arrays = [np.asarray(output) for output in outputs]
    by_class = (
        array[:, 1] for array in arrays if array.ndim == 2 and array.shape[1] > 1
    )
    return next(by_class, arrays[0]).astype(np.float32).ravel()


def nearest_rows(queries: np.ndarray, candidates: np.ndarray, count: int) -> np.ndarray:
    """For each query, the positions of its `count` nearest candidates, nearest first."""
    count = min(count, len(candidates))
    half_norms = np.einsum("ij,ij->i", candidates, candidates) / 2
    found = np.empty((len(queries), count), np.int32)
    step = max(16, _DISTANCE_BATCH_SIZE // len(candidates))
    for start in range(0, len(queries), step):
        # Orders candidates as the distance does; the query's own length is the same for all of them.
        closeness = queries[start : start + step] @ candidates.T
        closeness -= half_norms
        lines = np.arange(len(closeness))
        for place in range(count):
            best = closeness.argmax(axis=1)
            found[start : start + step, place] = best
            closeness[lines, best] = -np.inf
    return found


def nearest_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    member_ids: np.ndarray,
    members: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each query with its `count` nearest members other than itself.

    Returns the pairs' query positions, member positions and Euclidean distances.
    """
    found = nearest_rows(queries, members, count + 1)
    is_other = member_ids[found] != query_ids[:, None]
    query_at, place = np.nonzero(is_other & (is_other.cumsum(axis=1) <= count))
    member_at = found[query_at, place]
    return (
        query_at,
        member_at,
        np.linalg.norm(queries[query_at] - members[member_at], axis=1),
    )
