import numpy as np

from parcelmood.ml import training, trees
from parcelmood.ml.features import FeatureTransform
from parcelmood.ml.training import TrainingSet
from parcelmood.ml.trees import Tree, predict_means_by_depth
from parcelmood.operators.sampling import sample_exact_size

# Rows with feature 0 <= 1 reach a leaf at depth 1; the rest are split on feature 1 at threshold 5.
TREE = Tree(
    feature=np.array([0, 0, 1, 0, 0]),
    threshold=np.array([1, np.inf, 5, np.inf, np.inf]),
    left=np.array([1, 1, 3, 3, 4]),
    value=np.array([0.5, 0.1, 0.7, 0.6, 0.9]),
    levels=30,
)


def test_tree_traversal_stops_at_leaves(monkeypatch):
    step_counts, original_descend = [], Tree.descend

    def spy_descend(tree, matrix, nodes, levels):
        step_counts.append(len(nodes) * levels)
        return original_descend(tree, matrix, nodes, levels)

    monkeypatch.setattr(Tree, "descend", spy_descend)
    means = predict_means_by_depth(
        [TREE], [1, 2, 30], np.array([[0.0, 9], [2, 5], [2, 6]])
    )
    assert means.tolist() == [[0.1, 0.1, 0.1], [0.7, 0.6, 0.6], [0.7, 0.9, 0.9]]
    assert sum(step_counts) == 5


def test_rank_encoding_preserves_predictions():
    forest = [TREE._replace(threshold=TREE.threshold + shift) for shift in range(300)]
    values = [-np.inf, 0, 1, 1.5, 5, 299, 400, np.inf, np.nan]
    matrix = np.array([(first, second, 0) for first in values for second in values])
    encoded_forest, thresholds = trees.rank_encode_trees(forest, width=3)
    actual = predict_means_by_depth(
        encoded_forest, [1, 30], trees.rank_encode_features(thresholds, matrix)
    )
    np.testing.assert_array_equal(
        actual, predict_means_by_depth(forest, [1, 30], matrix)
    )


def test_row_limited_fit_partitions_only_sampled_rows(spark, monkeypatch):
    sizes, original_layout = [], training._laid_out
    monkeypatch.setattr(
        training,
        "_laid_out",
        lambda df, size: sizes.append(size) or original_layout(df, size),
    )
    df = spark.range(200).selectExpr(
        "id AS row_id", "int(id % 2) AS is_satisfied", "array(double(id)) AS features"
    )
    training_set = TrainingSet(df, FeatureTransform.fit_filling(df, ["a"]))
    sampled_rows = training_set.fitted_rows(20, seed=1).arrays().collect()
    assert sizes == [20]
    expected_df = sample_exact_size(
        training_set.fitted_rows(None, seed=1).arrays(), 20, 1, "row_id"
    ).drop("rank_no")
    assert sorted(sampled_rows) == sorted(expected_df.collect())
