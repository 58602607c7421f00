import math
from collections import Counter

import numpy as np
import pytest

from parcelmood.ml import preparation, sql
from parcelmood.ml.splits import assign_splits
from parcelmood.operators.frames import create_local_frame
from tests import brute_force, made_up
from tests.comparison import assert_all_match_sql
from tests.settings import DISTRIBUTED, session_settings

EXPECTED_SQL = {
    preparation.feature_fill_values: sql.FEATURE_FILL_VALUES,
    preparation.standard_scale: sql.STANDARD_SCALE,
    preparation.balanced_weights: sql.BALANCED_WEIGHTS,
    preparation.anova_select: sql.ANOVA_SELECT,
}


def classes(spark, num_negative, num_positive):
    return create_local_frame(
        spark,
        enumerate([0] * num_negative + [1] * num_positive),
        "row_id long, is_satisfied int",
    )


def test_steps_match_reference_sql(spark, small_tables):
    assert_all_match_sql(spark, EXPECTED_SQL, small_tables)


def test_distributed_steps_match_reference_sql_on_edge_cases(
    spark, odd_tables, distributed
):
    assert_all_match_sql(spark, EXPECTED_SQL, odd_tables)


def test_steps_handle_empty_tables(spark, empty_tables):
    for step in (
        preparation.balanced_weights,
        preparation.anova_select,
        preparation.prepare_training_data,
    ):
        assert step(spark, empty_tables).count() == 0
    profile = preparation.feature_fill_values(spark, empty_tables).drop(
        "feature", "feature_no"
    )
    assert profile.collect() == [(0, None, None, None, False)] * 5


@pytest.mark.parametrize(
    ("labels", "f_value"), [([0, 0, 1], math.inf), ([0, 1], None), ([1, 1, 1], None)]
)
def test_degenerate_f_values(spark, tmp_path, labels, f_value):
    rows = [
        (n, 0, "a", None, label, 7 if n == len(labels) - 1 else 3)
        for n, label in enumerate(labels)
    ]
    (row,) = preparation.anova_select(
        spark, made_up.write_tables(tmp_path, {"processed_orders": rows})
    ).collect()
    assert (row.feature, row.f_value, row.selected) == ("delivery_days", f_value, True)


@pytest.mark.parametrize("sizes", [(20, 80), (1, 2), (3, 7), (0, 14), (333, 1009)])
def test_splits_and_folds_have_exact_sizes(spark, sizes):
    counts = Counter(row[1:] for row in assign_splits(classes(spark, *sizes)).collect())
    assert counts.total() == sum(sizes)
    for label, size in enumerate(sizes):
        assert (
            counts[label, "test", None]
            == counts[label, "validation", None]
            == round(size / 5)
        )
        fold_sizes = [counts[label, "train", fold] for fold in range(3)]
        assert sum(fold_sizes) == size - 2 * round(size / 5)
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_splits_depend_on_seed_not_partitioning(spark):
    df = classes(spark, 2000, 6000)
    baseline = sorted(assign_splits(df).collect())
    with session_settings(spark, DISTRIBUTED):
        assert sorted(assign_splits(df.repartition(5)).collect()) == baseline
    assert sorted(assign_splits(df, seed=1).collect()) != baseline
    assert np.mean(
        [row.row_id for row in baseline if row.split == "test"]
    ) == pytest.approx(4000, rel=0.05)


def test_training_data_is_imputed_and_excludes_constant_features(spark, feature_tables):
    result = preparation.prepare_training_data(spark, feature_tables)
    features, _ = brute_force.load_labelled_features(feature_tables)
    non_constant_features = features.loc[:, features.nunique() > 1]
    assert result.schema["features"].metadata["names"] == list(
        non_constant_features.columns
    )
    np.testing.assert_allclose(
        [row.features for row in sorted(result.collect())], non_constant_features
    )


def test_string_features_are_cast_to_numeric_and_duplicates_get_unique_ids(spark):
    rows = [("a", 1, "2", 0)] * 3 + [("b", 0, "8", 1), ("c", 0, "n/a", 0)]
    dataset = create_local_frame(
        spark, rows, "order_id string, is_satisfied int, size string, leak int"
    )
    prepared = preparation.prepare_features(dataset, exclude=["leak"])
    result = prepared.rows.select("row_id", prepared.transform.apply()).collect()
    assert sorted(features for _, features in result) == [[2], [2], [2], [2], [8]]
    assert len({row_id for row_id, _ in result}) == 5
