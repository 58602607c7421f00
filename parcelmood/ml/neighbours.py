"""Approximate nearest neighbour search for every row of a table, without comparing all pairs.

Rows are assigned to their nearest k-means centroid, and each query probes only its few nearest cells
(an inverted file index, as in Jegou et al., 2011). The probe count is calibrated against exact results
for a sample. Large cells are searched exhaustively, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from parcelmood.functions.numbers import deterministic_uniform
from parcelmood.ml.blocks import as_matrix, nearest_pairs, nearest_rows
from parcelmood.ml.features import FEATURES, ROW_ID
from parcelmood.operators.frames import create_local_frame
from parcelmood.operators.ranking import top_k_rows
from parcelmood.operators.sampling import sample_exact_size
from parcelmood.parallel import run_jobs
from parcelmood.scratch import checkpoint, materialize

NEIGHBOUR_ID = "neighbour_row_id"

# Average number of rows in each member block and query block that a task holds in memory.
BLOCK_ROWS = 32_768
TARGET_RECALL = 0.95

_TRAINING_ROWS_PER_CELL = 128
_KMEANS_ITERATIONS = 6
_CALIBRATION_QUERIES = 400


def nearest_neighbours(
    points: DataFrame,
    k: int,
    seed: int,
    recall: float = TARGET_RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `min(k, rows - 1)` neighbours per row as `row_id`, `rank_no`, `neighbour_row_id`, `distance`.

    `points` must have a unique `row_id` and no missing values in `features`, and is scanned several times.
    Distances are exact. `recall` is the target fraction of true nearest neighbours; 1 gives an exact search.
    """
    spark = points.sparkSession
    # Keep at most k + 1 duplicates of each feature vector, since no query needs more.
    hashed_df = points.withColumn("fingerprint", F.xxhash64(FEATURES))
    members_df = materialize(
        top_k_rows(hashed_df, [ROW_ID], k + 1, by=["fingerprint"]).select(
            ROW_ID, FEATURES
        )
    )
    member_count = members_df.count()
    if member_count < 2:
        return create_local_frame(
            spark,
            [],
            f"{ROW_ID} long, rank_no int, {NEIGHBOUR_ID} long, distance double",
        )
    centroids = spark.sparkContext.broadcast(
        _fit_centroids(members_df, member_count, k, seed)
    )
    nprobe = (
        len(centroids.value)
        if recall >= 1
        else _calibrate_probe_count(points, members_df, centroids, k, seed, recall)
    )
    indexed_df = members_df.withColumn("cells", _nearest_cells(centroids, 1))
    probes_df = points.withColumn("cells", _nearest_cells(centroids, nprobe))
    members_df, queries_df = run_jobs(
        spark, lambda: materialize(indexed_df), lambda: materialize(probes_df)
    )
    candidates_df = _search_cells(queries_df, members_df, k, block_rows)
    return top_k_rows(candidates_df, ["distance", NEIGHBOUR_ID], k, by=[ROW_ID]).select(
        ROW_ID, "rank_no", NEIGHBOUR_ID, "distance"
    )


def _fit_centroids(
    members_df: DataFrame, member_count: int, k: int, seed: int
) -> np.ndarray:
    """Fit k-means centroids on a sample, dropping small clusters so that every cell can supply `k` neighbours.

    The cell count grows with the square root of the row count, balancing cell selection cost against search cost.
    For ten billion rows with 62 features, the centroids take 12 MB.
    """
    cell_count = max(2, math.isqrt(member_count) // 4)
    fraction = cell_count * _TRAINING_ROWS_PER_CELL / member_count
    sample_df = (
        members_df.filter(deterministic_uniform(seed, "centres", ROW_ID) < fraction)
        .repartition(1 + cell_count // 32, ROW_ID)
        .sortWithinPartitions(ROW_ID)
        .select(array_to_vector(FEATURES).alias(FEATURES))
    )
    model = KMeans(
        k=cell_count, initMode="random", maxIter=_KMEANS_ITERATIONS, seed=seed
    ).fit(checkpoint(sample_df))
    centroids = np.array(model.clusterCenters())
    has_enough_rows = np.array(model.summary.clusterSizes[: len(centroids)]) >= 2 * (
        k + 1
    )
    return centroids[has_enough_rows] if has_enough_rows.any() else centroids[:1]


def _calibrate_probe_count(
    points: DataFrame,
    members_df: DataFrame,
    centroids: Broadcast,
    k: int,
    seed: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach `recall`, using an exact search for a sample of queries."""
    sample = sample_exact_size(points, _CALIBRATION_QUERIES, seed, key=ROW_ID).toArrow()
    query_ids = sample[ROW_ID].to_numpy()
    queries = as_matrix(sample[FEATURES])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Track the nearest members across batches and emit them once per partition."""
        ids, vectors = query_ids[:0], queries[:0]
        for batch in batches:
            ids = np.concatenate([ids, batch[ROW_ID].to_numpy()])
            vectors = np.concatenate([vectors, as_matrix(batch[FEATURES])])
            nearest_idx = np.unique(nearest_rows(queries, vectors, k + 1))
            ids = ids[nearest_idx]
            vectors = vectors[nearest_idx]
        if len(ids):
            query_idx, member_idx, distance = nearest_pairs(
                query_ids, queries, ids, vectors, k
            )
            cell = nearest_rows(vectors, centroids.value, 1)[member_idx, 0]
            yield pa.record_batch(
                {"query": query_idx, "cell": cell, "distance": distance}
            )

    pairs_df = members_df.mapInArrow(
        search_partition, "query long, cell int, distance double"
    )
    exact_df = (
        top_k_rows(pairs_df, ["distance", "cell"], k, by=["query"])
        .groupBy("query")
        .agg(F.collect_list("cell"))
    )
    required_probes = []
    for query, cells in exact_df.collect():
        centroid_distances = np.linalg.norm(centroids.value - queries[query], axis=1)
        required_probes.extend(
            np.count_nonzero(centroid_distances <= centroid_distances[cell])
            for cell in cells
        )
    return int(np.quantile(required_probes, recall, method="higher"))


def _nearest_cells(centroids: Broadcast, count: int) -> Column:
    @F.arrow_udf("array<int>")
    def find_nearest_cells(features: pa.Array) -> pa.Array:
        cells = nearest_rows(as_matrix(features), centroids.value, count)
        return pa.FixedSizeListArray.from_arrays(cells.ravel(), cells.shape[1]).cast(
            pa.list_(pa.int32())
        )

    return find_nearest_cells(FEATURES)


def _search_cells(
    queries_df: DataFrame, members_df: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Compare all query and member blocks in each cell, keeping `k` candidates per query for each block pair."""
    queries_df, members_df = (
        df.select(ROW_ID, FEATURES, F.explode("cells").alias("cell"))
        for df in (queries_df, members_df)
    )
    block_count = F.ceil(F.count("*") / block_rows)
    block_counts_df = checkpoint(
        queries_df.groupBy("cell")
        .agg(block_count.alias("query_blocks"))
        .join(
            members_df.groupBy("cell").agg(block_count.alias("member_blocks")), "cell"
        )
    )
    num_partitions = int(
        queries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    group_keys = ("cell", "query_block", "member_block")

    def group_by_block_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            df.join(F.broadcast(block_counts_df), "cell")
            .withColumn(
                f"{side}_block", F.pmod(F.xxhash64(ROW_ID), F.col(f"{side}_blocks"))
            )
            .withColumn(
                f"{other_side}_block",
                F.explode(F.expr(f"sequence(0L, {other_side}_blocks - 1)")),
            )
            .select(*group_keys, ROW_ID, FEATURES)
            .repartition(num_partitions, *group_keys)
            .groupBy(*group_keys)
        )

    def search_block_pair(query_block: pa.Table, member_block: pa.Table) -> pa.Table:
        # Sort so that ties are broken deterministically, regardless of shuffle order.
        member_block = member_block.sort_by(ROW_ID)
        query_ids = query_block[ROW_ID].to_numpy()
        member_ids = member_block[ROW_ID].to_numpy()
        query_idx = []
        member_idx = []
        distance = np.empty(0)
        if len(query_block) and len(member_block):
            query_vectors = as_matrix(query_block[FEATURES])
            member_vectors = as_matrix(member_block[FEATURES])
            query_idx, member_idx, distance = nearest_pairs(
                query_ids, query_vectors, member_ids, member_vectors, k
            )
        return pa.table(
            {
                ROW_ID: query_ids[query_idx],
                NEIGHBOUR_ID: member_ids[member_idx],
                "distance": distance,
            }
        )

    return (
        group_by_block_pair(queries_df, "query", "member")
        .cogroup(group_by_block_pair(members_df, "member", "query"))
        .applyInArrow(
            search_block_pair, f"{ROW_ID} long, {NEIGHBOUR_ID} long, distance double"
        )
    )
