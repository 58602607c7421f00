import numpy as np
import pytest

from parcelmood.ml import neighbours, oversampling
from parcelmood.ml.neighbours import nearest_neighbours
from parcelmood.operators.frames import create_local_frame
from tests import brute_force


def run_neighbour_search(spark, points, **search_options):
    df = create_local_frame(
        spark, enumerate(points.tolist()), "row_id long, features array<double>"
    )
    return nearest_neighbours(df, 5, seed=1, **search_options).toArrow().to_pandas()


def recall(pairs, points):
    """Validate the neighbour pairs and return their recall against a brute-force search."""
    k = min(5, len(points) - 1)
    true_distances = brute_force.pairwise_distances(points)
    pairs = pairs.sort_values(["row_id", "rank_no"])
    assert pairs.rank_no.tolist() == list(range(1, k + 1)) * len(points)
    assert not pairs.duplicated(["row_id", "neighbour_row_id"]).any()
    np.testing.assert_allclose(
        pairs.distance, true_distances[pairs.row_id, pairs.neighbour_row_id], atol=1e-9
    )
    distances = pairs.distance.to_numpy().reshape(len(points), k)
    assert (np.diff(distances) >= 0).all()
    return np.mean(distances <= np.sort(true_distances)[:, k - 1 : k] + 1e-9)


def test_approximate_search_has_high_recall(spark):
    rng = np.random.default_rng(5)
    points = np.vstack(
        [rng.normal(size=(2000, 12)), np.ones((1000, 12)), np.full((1, 12), 500.0)]
    )
    assert recall(run_neighbour_search(spark, points, block_rows=50), points) >= 0.9


@pytest.mark.parametrize("count", [2, 6, 200])
def test_search_is_exact_when_target_recall_is_one(spark, count):
    points = np.random.default_rng(count).integers(0, 3, size=(count, 4)).astype(float)
    assert (
        recall(run_neighbour_search(spark, points, recall=1, block_rows=64), points)
        == 1
    )


def test_small_input_returns_k_neighbours_per_row(spark):
    points = np.repeat(np.eye(7) * 100, 2, axis=0) + np.random.default_rng(0).normal(
        size=(14, 7)
    )
    assert recall(run_neighbour_search(spark, points), points) >= 0.9


def test_fits_multiple_centroids_for_small_input(spark):
    points = np.random.default_rng(1).normal(size=(400, 3)).tolist()
    points_df = create_local_frame(
        spark, enumerate(points), "row_id long, features array<double>"
    )
    assert len(neighbours._fit_centroids(points_df, 400, k=5, seed=1)) == 5


@pytest.mark.parametrize(
    ("wanted", "reached"), [(1, 1), (neighbours.TARGET_RECALL, 0.9)]
)
def test_minority_neighbours_use_standardized_features(
    spark, feature_tables, wanted, reached
):
    features, labels = brute_force.load_labelled_features(feature_tables)
    points = brute_force.standardize(features, features)[labels == 0]
    pairs = (
        oversampling.minority_neighbours(spark, feature_tables, wanted)
        .toArrow()
        .to_pandas()
    )
    for column in ("row_id", "neighbour_row_id"):
        pairs[column] = points.index.get_indexer(pairs[column])
    assert recall(pairs, points.to_numpy()) >= reached


def test_smote_interpolates_between_nearest_neighbours(
    spark, learnable_tables, either_plan
):
    features, labels = brute_force.load_labelled_features(learnable_tables)
    points = brute_force.standardize(features, features)[labels == 0]
    rows = (
        oversampling.smote_oversample(spark, learnable_tables, recall=1)
        .toArrow()
        .to_pandas()
    )
    assert sorted(rows.synthetic_no) == list(range(len(labels) - 2 * len(points)))
    assert set(rows.is_satisfied) == {0}
    assert (
        rows.gap.between(0, 1, inclusive="left").all() and 0.4 < rows.gap.mean() < 0.6
    )
    starts = points.loc[rows.row_id].to_numpy()
    ends = points.loc[rows.neighbour_row_id].to_numpy()
    expected = starts + rows.gap.to_numpy()[:, None] * (ends - starts)
    np.testing.assert_allclose(np.stack(rows.features), expected, atol=1e-9)
    kth_distances = np.sort(brute_force.pairwise_distances(points.to_numpy()))[
        points.index.get_indexer(rows.row_id), 4
    ]
    assert (np.linalg.norm(ends - starts, axis=1) <= kth_distances + 1e-9).all()


@pytest.mark.parametrize("labels", [[0, 1, 1, 1], [0, 0, 1, 1], [1, 1], []])
def test_no_synthetic_rows_for_too_few_minority_rows_or_balanced_classes(spark, labels):
    schema = "row_id long, is_satisfied int, features array<double>"
    df = create_local_frame(
        spark, [(n, label, [float(n)]) for n, label in enumerate(labels)], schema
    )
    assert (
        oversampling.generate_synthetic_rows(
            df, {label: labels.count(label) for label in labels}
        ).count()
        == 0
    )
