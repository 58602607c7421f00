"""Tests for the built-in training jobs at their full tree counts. These are the slowest tests."""

from collections import defaultdict

import pytest

from parcelmood.ml import curves, jobs
from parcelmood.ml.experiments import CURVE, GRID
from parcelmood.ml.runs import METRIC_COLUMNS, RunStore
from parcelmood.parallel import map_jobs
from parcelmood.sources.dataset import read_processed_orders
from tests import brute_force

SETTINGS = {(experiment.model_name, experiment.setting) for experiment in GRID}
MIN_AUC = 0.7


def assert_ranked(leaderboard_df, settings, metric):
    assert leaderboard_df.columns == [
        "model_name",
        "setting",
        "rank_no",
        *METRIC_COLUMNS,
    ]
    runs = leaderboard_df.collect()
    assert sorted(run[:2] for run in runs) == sorted(settings)
    assert [run.rank_no for run in runs] == list(range(1, len(settings) + 1))
    assert [run[metric] for run in runs] == sorted(
        (run[metric] for run in runs), reverse=True
    )
    assert min(run.test_roc_auc for run in runs) >= MIN_AUC


def test_boosted_models_score_all_labelled_rows_and_generalize(spark, small_tables):
    _, labels = brute_force.load_labelled_features(small_tables)
    trainers = jobs.train_boosted_trees, jobs.train_deep_boosted_trees
    for scored_df in map_jobs(
        spark, lambda train: train(spark, small_tables), trainers
    ):
        scored_pdf = scored_df.toArrow().to_pandas()
        assert sorted(scored_pdf.row_id) == list(labels.index)
        test_pdf = scored_pdf.query("split == 'test'")
        assert (
            brute_force.pairwise_auc(test_pdf.is_satisfied, test_pdf.probability)
            >= MIN_AUC
        )


def test_experiment_grid_ranks_all_eighteen_runs(spark, small_tables):
    assert_ranked(jobs.experiment_grid(spark, small_tables), SETTINGS, "test_f1")


def test_linear_leaderboard_ranks_all_six_runs(spark, small_tables):
    linear_settings = [setting for setting in SETTINGS if "logistic" in setting[0]]
    assert_ranked(
        jobs.linear_model_leaderboard(spark, small_tables), linear_settings, "val_f1"
    )


def test_validation_curve_train_f1_increases_with_depth(spark, small_tables):
    points = curves.validation_curve_depth(spark, small_tables).collect()
    assert [point.max_depth for point in points] == [3, 5, 10, 15, 20, 30, 0]
    assert all(0.8 <= f1 <= 1 for point in points for f1 in point[1:])
    assert points[5].train_f1 > points[0].train_f1


def test_each_grid_run_stores_its_validation_curve(spark, small_tables, tmp_path):
    experiments = [
        exp
        for exp in GRID
        if (exp.model_name, exp.setting)
        in {("logistic", "1"), ("random_forest", "100/10")}
    ]
    param_values = defaultdict(set)
    for point in jobs.grid_validation_curves(
        spark, small_tables, str(tmp_path), experiments
    ).collect():
        param_values[point[:3]].add(point.param_value)
        assert 0.7 <= point.train_f1 <= 1 and 0.7 <= point.held_out_f1 <= 1
    assert param_values == {
        ("logistic", "1", "C"): {"0.0001", "0.001", "0.01", "0.1", "1", "10", "100"},
        ("random_forest", "100/10", "max_depth"): {
            "3",
            "5",
            "10",
            "15",
            "20",
            "30",
            "unlimited",
        },
    }
    store = RunStore(spark, str(tmp_path))
    assert [
        store.read_table(run.run_id, CURVE).count() for run in store.log().collect()
    ] == [7, 7]


def test_best_named_run_scores_all_rows(spark, small_tables):
    scored_pdf = jobs.score_with_best_run(spark, small_tables).toArrow().to_pandas()
    assert (
        scored_pdf.row_id.is_unique
        and len(scored_pdf) == read_processed_orders(spark, small_tables).count()
    )
    assert (
        scored_pdf.probability.notna().all()
        and (scored_pdf.split.notna() == scored_pdf.is_satisfied.isin([0, 1])).all()
    )
    assert sorted(scored_pdf.run_names[0]) == [
        "baseline",
        "candidate",
        "selected_logistic",
    ]
    assert list(scored_pdf.run_test_f1[0]) == sorted(
        scored_pdf.run_test_f1[0], reverse=True
    )
    test_pdf = scored_pdf.query("split == 'test'")
    predicted = test_pdf.probability > 0.5
    f1 = (
        2
        * (predicted * test_pdf.is_satisfied).sum()
        / (predicted.sum() + test_pdf.is_satisfied.sum())
    )
    assert f1 == pytest.approx(scored_pdf.run_test_f1[0][0], abs=1e-4)
