from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from parcelmood.ml import boosting, growing, trees
from parcelmood.ml.boosting import BinnedRows
from parcelmood.ml.experiments import Experiment
from parcelmood.ml.features import FeatureTransform
from parcelmood.ml.growing import BoostingParams
from parcelmood.ml.training import TrainingSet
from parcelmood.ml.trees import (
    TrainingBlock,
    compute_gradient_histogram,
    predict_margins,
)
from parcelmood.operators.frames import create_local_frame
from parcelmood.parallel import map_jobs
from parcelmood.scratch import checkpoint
from tests.brute_force import sigmoid

NO_SUBSAMPLING_PARAMS = BoostingParams(
    trees=20,
    max_depth=3,
    min_leaf_weight=1.0,
    penalty=1.0,
    learning_rate=0.3,
    row_share=1.0,
    feature_share=1.0,
    seed=1,
)

RNG = np.random.default_rng(4)
# Three interacting features and one constant feature. A third of the rows are duplicates of a single row.
FEATURE_MATRIX = np.vstack(
    [RNG.integers(0, [6, 6, 2, 1], size=(800, 4)), np.tile([5, 5, 1, 0], (400, 1))]
).astype(float)
LABELS = (
    (FEATURE_MATRIX[:, 0] > 1)
    ^ (FEATURE_MATRIX[:, 1] + 2 * FEATURE_MATRIX[:, 2] > 4)
    ^ (RNG.random(1200) < 0.05)
).astype(int)


def fit(spark, params, partitions=1):
    rows = zip(range(len(LABELS)), LABELS.tolist(), FEATURE_MATRIX.tolist())
    df = create_local_frame(
        spark, rows, "row_id long, is_satisfied int, features array<double>"
    )
    return BinnedRows.of(
        checkpoint(df.repartition(partitions)), prior_log_odds=0.0
    ).fit(params)


def newton_step(margins, mask):
    p = sigmoid(margins[mask])
    gradient = (p - LABELS[mask]).sum()
    hessian = (p * (1 - p)).sum() + 1
    return -0.3 * gradient / hessian, gradient**2 / hessian


def test_stumps_match_exhaustive_search(spark):
    margins = np.zeros(len(LABELS))
    left_masks = [
        column <= threshold
        for column in FEATURE_MATRIX.T
        for threshold in np.unique(column)[:-1]
    ]
    for _ in range(20):
        best_mask = max(
            left_masks,
            key=lambda mask: newton_step(margins, mask)[1]
            + newton_step(margins, ~mask)[1],
        )
        margins = margins + np.where(
            best_mask,
            newton_step(margins, best_mask)[0],
            newton_step(margins, ~best_mask)[0],
        )
    np.testing.assert_allclose(
        predict_margins(
            fit(spark, replace(NO_SUBSAMPLING_PARAMS, max_depth=1)).trees,
            FEATURE_MATRIX,
        ),
        margins,
    )


@pytest.mark.parametrize("partitions", [1, 3])
def test_depth_three_trees_match_sequential_exhaustive_search(spark, partitions):
    margins = np.zeros(len(LABELS))
    left_masks = [
        column <= threshold
        for column in FEATURE_MATRIX.T
        for threshold in np.unique(column)[:-1]
    ]

    def compute_leaf_values(node_mask, depth):
        hessians = sigmoid(margins) * (1 - sigmoid(margins))
        splits = [
            (node_mask & left_mask, node_mask & ~left_mask)
            for left_mask in left_masks
            if depth
        ]
        candidates = [
            (node_mask,),
            *(
                split
                for split in splits
                if min(hessians[mask].sum() for mask in split) >= 1
            ),
        ]
        best = max(
            candidates,
            key=lambda masks: sum(newton_step(margins, mask)[1] for mask in masks),
        )
        return (
            sum(compute_leaf_values(mask, depth - 1) for mask in best)
            if len(best) > 1
            else node_mask * newton_step(margins, node_mask)[0]
        )

    for _ in range(10):
        margins = margins + compute_leaf_values(np.ones(len(LABELS), bool), 3)
    np.testing.assert_allclose(
        predict_margins(
            fit(spark, replace(NO_SUBSAMPLING_PARAMS, trees=10), partitions).trees,
            FEATURE_MATRIX,
        ),
        margins,
    )


def test_multi_pass_level_growth_matches_single_pass(spark, monkeypatch):
    params = replace(
        NO_SUBSAMPLING_PARAMS, trees=8, max_depth=10, min_leaf_weight=0.1, penalty=0.01
    )
    single_pass_model = fit(spark, params)
    monkeypatch.setattr(growing, "NODES_PER_PASS", 2)
    np.testing.assert_allclose(
        predict_margins(fit(spark, params).trees, FEATURE_MATRIX),
        predict_margins(single_pass_model.trees, FEATURE_MATRIX),
    )
    assert max(len(tree.leaves) for tree in single_pass_model.trees) > 31


def test_leaf_values_equal_newton_step_given_previous_trees(spark):
    model = fit(spark, NO_SUBSAMPLING_PARAMS)
    assert len(model.trees) == 20
    for index, tree in enumerate(model.trees):
        margins = predict_margins(model.trees[:index], FEATURE_MATRIX)
        leaf_ids = tree.leaf_of(FEATURE_MATRIX)
        assert set(leaf_ids) == set(tree.leaves)
        for leaf in tree.leaves:
            assert tree.value[leaf] == pytest.approx(
                newton_step(margins, leaf_ids == leaf)[0]
            )
    assert np.mean((predict_margins(model.trees, FEATURE_MATRIX) > 0) == LABELS) > 0.93
    assert model.importances()[3] == 0


def test_model_is_independent_of_partitioning(spark, monkeypatch):
    params = replace(
        NO_SUBSAMPLING_PARAMS,
        trees=3,
        max_depth=4,
        max_leaves=6,
        row_share=0.8,
        feature_share=0.8,
    )
    single_partition_model = fit(spark, params, partitions=1)
    monkeypatch.setattr(boosting, "FAN_IN", 2)
    distributed_model = fit(spark, params, partitions=5)
    np.testing.assert_allclose(
        predict_margins(distributed_model.trees, FEATURE_MATRIX),
        predict_margins(single_partition_model.trees, FEATURE_MATRIX),
    )
    assert max(len(tree.leaves) for tree in single_partition_model.trees) == 6


@pytest.mark.parametrize(
    "mistake", [{"max_depth": -1}, {"penalty": 0}, {"row_share": 80}]
)
def test_rejects_invalid_params(mistake):
    with pytest.raises(ValueError, match="must"):
        replace(NO_SUBSAMPLING_PARAMS, **mistake)


def test_subsamples_rows_per_tree():
    rng, num_rows = np.random.default_rng(0), 20_000
    row_hashes = rng.integers(2**64, size=num_rows, dtype=np.uint64)
    block = TrainingBlock(
        np.zeros((num_rows, 1), np.uint16),
        np.zeros(num_rows),
        row_hashes,
        np.zeros(num_rows),
    )
    trees = [
        replace(NO_SUBSAMPLING_PARAMS, row_share=0.8).start_tree(rng, 1)
        for _ in range(2)
    ]
    first_fraction, second_fraction = (
        2
        * compute_gradient_histogram(block, tree, np.zeros(1), bin_count=1)[0, 0, -1]
        / num_rows
        for tree in trees
    )
    assert first_fraction != second_fraction
    assert (first_fraction, second_fraction) == pytest.approx((0.8, 0.8), abs=0.01)


def test_subsamples_features_per_tree(spark):
    model = fit(
        spark, replace(NO_SUBSAMPLING_PARAMS, trees=6, max_depth=2, feature_share=0.25)
    )
    features_per_tree = [
        set(np.delete(tree.feature, tree.leaves)) for tree in model.trees
    ]
    assert max(map(len, features_per_tree)) == 1
    assert len(set().union(*features_per_tree)) > 1


def test_histogram_includes_only_sampled_features():
    bin_indices = np.array([[0, 2], [1, 3], [1, 3], [0, 2], [0, 2]], np.uint16)
    block = TrainingBlock(bin_indices, np.zeros(5), np.zeros(5, np.uint64), np.zeros(5))
    tree = NO_SUBSAMPLING_PARAMS.start_tree(np.random.default_rng(0), 2)._replace(
        columns=np.array([1])
    )
    histogram = compute_gradient_histogram(block, tree, np.array([0, 2]), bin_count=4)
    assert histogram[:, 0].tolist() == [[0, 0, 0, 1, 2.5], [0, 0, 0, 0.5, 1.25]]


def test_partition_count_is_one_until_input_justifies_job_overhead():
    counts = [
        boosting.partition_count(num_rows, partition_rows=100)
        for num_rows in (1, 101, 300, 301, 2000)
    ]
    assert counts == [1, 1, 1, 4, 20]


def measure_driver_result_bytes(spark, action):
    """Return the total result size, in bytes, of all tasks run by `action`."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).resultSize()
        for stage_id in stage_ids
    )


@pytest.fixture(scope="module")
def wide_rows(spark):
    features_expr = f"array({', '.join(f'rand({n})' for n in range(40))}) AS features"
    df = spark.range(0, 8000, 1, 4).selectExpr(
        "id AS row_id", "int(rand(99) < 0.5) AS is_satisfied", features_expr
    )
    return BinnedRows.of(checkpoint(df), prior_log_odds=0.0)


def test_deep_trees_do_not_collect_histograms_to_driver(spark, wide_rows):
    params = replace(NO_SUBSAMPLING_PARAMS, trees=2, max_depth=8)
    assert measure_driver_result_bytes(spark, lambda: wide_rows.fit(params)) < 500_000


def test_concurrent_fits_collect_only_their_own_splits(spark, wide_rows):
    param_grid = [
        replace(NO_SUBSAMPLING_PARAMS, trees=2, max_depth=6, learning_rate=rate)
        for rate in (0.05, 0.1)
    ]
    models = []
    assert (
        measure_driver_result_bytes(
            spark, lambda: models.extend(map_jobs(spark, wide_rows.fit, param_grid))
        )
        < 750_000
    )
    single_partition_rows = replace(wide_rows, blocks=wide_rows.blocks.coalesce(1))
    for model, params in zip(models, param_grid, strict=True):
        assert model.gains == pytest.approx(single_partition_rows.fit(params).gains)


def test_boosting_applies_each_tree_to_cache_once_without_leaking_rdds(
    spark, monkeypatch
):
    applied_counts, apply_trees = [], boosting._after
    monkeypatch.setattr(
        boosting,
        "_after",
        lambda blocks, trees: applied_counts.append(len(trees))
        or apply_trees(blocks, trees),
    )
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 8)
    stump_params = replace(NO_SUBSAMPLING_PARAMS, max_depth=1)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    distributed_model = fit(spark, stump_params, partitions=3)
    assert applied_counts == [4, 4, 4, 4]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    np.testing.assert_allclose(
        predict_margins(distributed_model.trees, FEATURE_MATRIX),
        predict_margins(fit(spark, stump_params).trees, FEATURE_MATRIX),
    )


@pytest.mark.parametrize(
    ("kept_cells", "most_counted"), [(2**21, 3.5), (12_000, 4.5), (0, 6)]
)
def test_histogram_subtraction_scans_only_smaller_sibling(
    wide_rows, monkeypatch, kept_cells, most_counted
):
    (block,), bins = (
        trees.concat_blocks(map(TrainingBlock.unpacked, wide_rows.blocks.collect())),
        wide_rows.bins,
    )
    cell_indices = trees.sparse_histogram_indices(
        block.bins, bins.usual, len(bins.edges)
    )
    root = NO_SUBSAMPLING_PARAMS.start_tree(RNG, bins.width)
    histograms = trees.TreeHistograms(block, cell_indices, root, len(bins.edges))
    rows_scanned = []
    original_count = histograms._count
    monkeypatch.setattr(
        histograms,
        "_count",
        lambda node_indices, n: rows_scanned.append(sum(node_indices >= 0))
        or original_count(node_indices, n),
    )
    monkeypatch.setattr(trees, "_KEPT_CELLS", kept_cells)
    monkeypatch.setattr(growing, "NODES_PER_PASS", 3)

    def find_splits(completed_trees, tree):
        actual = histograms.of(tree)
        expected = compute_gradient_histogram(block, tree, bins.usual, len(bins.edges))
        np.testing.assert_allclose(bins.up_to_each(actual), bins.up_to_each(expected))
        return NO_SUBSAMPLING_PARAMS.best_splits(actual, tree.columns, bins)

    (fitted_tree,), _ = replace(NO_SUBSAMPLING_PARAMS, trees=1, max_depth=6).grow(
        bins, find_splits
    )
    assert fitted_tree.levels == 6
    assert sum(rows_scanned) <= most_counted * len(block.labels)


def test_driver_result_size_does_not_grow_with_partition_count(spark):
    features_expr = "array(double(id % 7), double(id % 11)) AS features"
    df = spark.range(20_000).selectExpr(
        "id AS row_id", "int(id % 7 + id % 13 > 9) AS is_satisfied", features_expr
    )
    training_set = TrainingSet(df, FeatureTransform.fit_filling(df, ["a", "b"]))
    models = []
    result_bytes = []
    for partition_rows in (5000, 1000):
        experiment = Experiment(
            "boosted_trees",
            {"trees": 1, "max_depth": 2, "partition_rows": partition_rows},
        )
        models.append(experiment.fit(training_set).classifier)
        result_bytes.append(
            measure_driver_result_bytes(spark, partial(experiment.fit, training_set))
        )
    assert result_bytes[1] == pytest.approx(result_bytes[0], rel=0.1)
    assert models[1].gains == pytest.approx(models[0].gains)


def test_task_count_scales_with_large_partition_counts():
    assert [boosting.task_count(partitions) for partitions in (1, 4, 20, 21, 1000)] == [
        1,
        4,
        4,
        5,
        200,
    ]


@pytest.mark.parametrize(
    ("sizes", "row_bytes"),
    [([2, 64, 1, 3, 2, 7, 2, 5], 3), ([300, 2, 100, 3], 6), ([1], 1)],
)
def test_bundled_feature_histograms_match_unbundled(sizes, row_bytes):
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, *sizes[:-1]])
    bin_count = sum(sizes)
    bin_indices = (offsets + rng.integers(0, sizes, (500, len(sizes)))).astype(
        np.uint16
    )
    block = TrainingBlock(
        bin_indices,
        rng.integers(0, 2, 500),
        np.zeros(500, np.uint64),
        rng.normal(size=500),
    )
    bins = growing.Bins(
        np.repeat(np.arange(len(sizes)), sizes),
        np.arange(bin_count),
        offsets,
        usual=offsets,
    )
    bundles = trees.FeatureBundles.of(offsets, bin_count)
    encoded_block = bundles.coded(block)
    assert encoded_block.bins[0].nbytes == row_bytes

    def find_splits(completed_trees, tree):
        bin_indicators = np.column_stack(
            [
                (bin_indices[:, :, None] == np.arange(bin_count)).any(axis=1),
                np.ones(500),
            ]
        )
        bin_indicators[:, offsets] = 0
        expected = (
            (tree.tree.leaf_of(bin_indices) == tree.nodes[:, None])
            * block.derivatives(np.arange(500))
        ) @ bin_indicators
        actual = compute_gradient_histogram(
            encoded_block, tree, offsets, bin_count, bundles
        )
        np.testing.assert_allclose(actual, [expected.real, expected.imag], atol=1e-10)
        return NO_SUBSAMPLING_PARAMS.best_splits(actual, tree.columns, bins)

    fitted_trees, _ = replace(NO_SUBSAMPLING_PARAMS, trees=1, max_depth=4).grow(
        bins, find_splits
    )
    np.testing.assert_array_equal(
        bundles.after(encoded_block, fitted_trees).margins,
        block.after(fitted_trees).margins,
    )
