"""Hamming distance similarity join for 64-bit fingerprints, implemented as a binary trie self-join.

Node pairs are traversed together and pruned as soon as the number of differing prefix bits exceeds the error
budget. Spark joins expand the upper levels one byte at a time while either node has too many fingerprints,
so skewed prefixes are split rather than collected. The remaining levels are traversed locally in tasks.

The budget grows with depth: for distance k, each of the key's k + 1 segments allows one more differing bit than
the previous one. By the cycle lemma, two keys within the distance stay within that budget when read from the
start of some segment. The trie is therefore built for these k + 1 rotations, which misses no edges and prunes
far earlier than a flat budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmood.llm.hamming_trie import KEY_BITS, budget_depths, find_spanning_edges
from parcelmood.operators.joins import lookup_join
from parcelmood.scratch import materialize

MAX_NODE_KEYS = 4096

# A node key stores the prefix in the high bits and the rotation in the low byte.
# At the maximum depth, a node has at most 256 keys.
_STRIDE = 8
_MAX_DEPTH = KEY_BITS - _STRIDE
_ROTATION_MASK = 2**_STRIDE - 1


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_node_keys: int = MAX_NODE_KEYS
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all `fingerprint` pairs within the distance.

    Each task reduces its pairs to a spanning forest, so it emits no more edges than members for a dense cluster.
    """
    if not 0 <= max_distance < KEY_BITS:
        raise ValueError(f"The distance must be between 0 and {KEY_BITS - 1}")
    rotations = [0, *budget_depths(max_distance)[:-1]]
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    rotated = F.expr(
        "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation)"
    )
    keys = distinct.withColumn("rotation", F.explode(F.lit(rotations))).select(
        "rotation", rotated.alias("key")
    )
    roots = fingerprints.sparkSession.range(1).select(
        F.explode(F.lit(rotations)).alias("root")
    )
    frontier = roots.select(
        *(F.col("root").cast("long").alias(side) for side in ("one", "other"))
    )
    edges = []
    for depth in range(_STRIDE, _MAX_DEPTH + 1, _STRIDE):
        keys_by_node = keys.select(
            _node_key(F.col("key"), F.col("rotation"), depth).alias("node"), "key"
        )
        pairs = materialize(
            _expand_child_pairs(
                frontier, keys_by_node.groupBy("node").count(), depth, max_distance
            )
        )
        fits_in_task = (F.col("most_keys") <= max_node_keys) | F.lit(
            depth == _MAX_DEPTH
        )
        edges.append(
            _join_subtries(pairs.filter(fits_in_task), keys_by_node, max_distance)
        )
        frontier = pairs.filter(~fits_in_task)
        if frontier.isEmpty():
            break
    return reduce(DataFrame.unionByName, edges)


def _node_key(path: Column, rotation: Column, depth: int) -> Column:
    return path.bitwiseAND(-1 << (KEY_BITS - depth) if depth else 0).bitwiseOR(rotation)


def _expand_child_pairs(
    pairs: DataFrame, nodes: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Expand each pair by one stride (up to 256 children per node), keeping child pairs within the error budget."""
    parent = _node_key(
        F.col("node"), F.col("node").bitwiseAND(_ROTATION_MASK), depth - _STRIDE
    )
    pairs = pairs.select(
        F.col("one").alias("one_parent"), F.col("other").alias("other_parent")
    )
    for side in ("one", "other"):
        children = nodes.select(parent, "node", "count").toDF(
            f"{side}_parent", side, f"{side}_keys"
        )
        pairs = pairs.join(children, f"{side}_parent")
    diff_bits = F.col("one").bitwiseXOR(F.col("other"))
    for max_errors, prefix_length in enumerate(budget_depths(max_distance)):
        pairs = pairs.filter(
            F.bit_count(F.shiftrightunsigned(diff_bits, KEY_BITS - prefix_length))
            <= max_errors
        )
    unique_pairs = pairs.filter(
        "one_parent != other_parent OR one < other OR one = other AND one_keys > 1"
    )
    return unique_pairs.select(
        "one", "other", F.greatest("one_keys", "other_keys").alias("most_keys")
    )


def _join_subtries(
    pairs: DataFrame, keys_by_node: DataFrame, max_distance: int
) -> DataFrame:
    """Join each pair of small nodes to their keys and traverse both subtries within a task."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_edges = [np.zeros((2, 0), np.uint64)]
            for left, right, *key_lists in zip(*batch.columns):
                keys = np.unique(
                    np.concatenate(
                        [key_list.values.to_numpy() for key_list in key_lists]
                    ).view(np.uint64)
                )
                edges = np.stack(
                    find_spanning_edges(keys, max_distance, across_root=left != right)
                )
                rotation = left.as_py() & _ROTATION_MASK
                batch_edges.append(edges >> rotation | edges << (-rotation % KEY_BITS))
            yield pa.record_batch(
                list(np.concatenate(batch_edges, axis=1).view(np.int64)),
                ["one", "other"],
            )

    nodes = pairs.select(F.explode(F.array("one", "other")).alias("node")).distinct()
    subtries = (
        lookup_join(keys_by_node, nodes, "node", "inner")
        .groupBy("node")
        .agg(F.collect_list("key"))
    )
    for side in ("one", "other"):
        pairs = pairs.join(subtries.toDF(side, f"{side}_keys"), side)
    return pairs.select("one", "other", "one_keys", "other_keys").mapInArrow(
        find_edges, "one long, other long"
    )
