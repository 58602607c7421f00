from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pytest
from onnxruntime.datasets import get_example
from pyspark import SparkContext

from parcelmood.ml import families, jobs
from parcelmood.ml import model as models
from parcelmood.ml.blocks import positive_class_scores
from parcelmood.ml.curves import (
    CrossValidation,
    validation_curve,
    validation_curve_penalty,
)
from parcelmood.ml.experiments import GRID, Experiment, run_experiment, run_grid
from parcelmood.ml.features import FeatureTransform
from parcelmood.ml.model import score_table
from parcelmood.ml.onnx_model import OnnxClassifier
from parcelmood.ml.preparation import load_prepared_orders, stratified_split
from parcelmood.ml.runs import RunStore
from parcelmood.ml.training import TrainingSet
from parcelmood.operators.frames import create_local_frame
from parcelmood.parallel import map_jobs
from parcelmood.sources.dataset import read_processed_orders
from tests import brute_force, made_up
from tests.comparison import assert_same_rows

# One experiment per model family, with reduced tree counts.
EXPERIMENTS = [
    Experiment("boosted_trees", {"trees": 15}),
    Experiment("deep_boosted_trees", {"trees": 10}),
    *(
        Experiment(name, {"trees": 20, "max_depth": 6})
        for name in ("smote_forest", "random_forest", "balanced_forest")
    ),
    Experiment("logistic"),
    Experiment("selected_logistic", {"c": 0.1, "features_kept": 10}),
]


@pytest.fixture(scope="module")
def data(spark, small_tables):
    return load_prepared_orders(spark, small_tables)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return RunStore(spark, str(tmp_path_factory.mktemp("runs")))


@pytest.fixture(scope="module")
def runs(data, store):
    return {row.model_name: row for row in run_grid(data, store, EXPERIMENTS).collect()}


def read_predictions(store, run):
    return (
        store.read_table(run.run_id, "predictions")
        .toArrow()
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )


def test_each_model_family_meets_auc_threshold_and_reports_correct_metrics(store, runs):
    assert len(runs) == len(EXPERIMENTS)
    for run in runs.values():
        test = read_predictions(store, run).query("split == 'test'")
        assert (test.prediction == (test.probability > 0.5)).all()
        true_pos = (test.prediction * test.is_satisfied).sum()
        assert run.test_f1 == pytest.approx(
            2 * true_pos / (test.prediction.sum() + test.is_satisfied.sum()), abs=1e-4
        )
        expected_auc = brute_force.pairwise_auc(test.is_satisfied, test.probability)
        assert run.test_roc_auc == pytest.approx(expected_auc, abs=1e-4)
        assert run.test_roc_auc > 0.7, run.model_name


def test_leaderboard_is_sorted_by_f1_descending_and_log_includes_all_parameters(
    store, runs
):
    assert [run.rank_no for run in runs.values()] == list(range(1, len(runs) + 1))
    assert [run.test_f1 for run in runs.values()] == sorted(
        (run.test_f1 for run in runs.values()), reverse=True
    )
    entry = store.log().where("model_name = 'random_forest'").first()
    assert (entry.setting, entry.params["trees"], entry.params["min_leaf_rows"]) == (
        "20/6",
        "20",
        "5",
    )


def test_class_balancing_improves_recall_for_unsatisfied_customers(store, runs):
    def get_recall(name):
        report_df = store.read_table(runs[name].run_id, "classification_report")
        return report_df.where("row_name = 'Unsatisfied'").first().recall

    assert min(get_recall("balanced_forest"), get_recall("smote_forest")) > get_recall(
        "random_forest"
    )


@pytest.mark.parametrize(
    ("name", "c", "balanced"),
    [("logistic", 1, True), ("selected_logistic", 0.1, False)],
)
def test_logistic_models_match_reference_fit_on_training_split(
    store, runs, small_tables, name, c, balanced
):
    scored, (features, labels) = read_predictions(
        store, runs[name]
    ), brute_force.load_labelled_features(small_tables)
    train_mask = scored.split == "train"
    features = features[store.load_model(runs[name].run_id).transform.used_names]
    scaled = brute_force.standardize(features, features[train_mask])
    beta = brute_force.fit_logistic_regression(
        scaled[train_mask], labels[train_mask], c, balanced
    )
    np.testing.assert_allclose(
        scored.probability, brute_force.predict_probabilities(scaled, beta), atol=1e-4
    )


def test_feature_importance_lists_features_used_by_model(store, runs):
    def get_top_features(name):
        return [
            row.feature
            for row in sorted(
                store.read_table(runs[name].run_id, "feature_importance").collect()
            )
        ]

    assert len(get_top_features("selected_logistic")) == 10
    assert len(get_top_features("random_forest")) == 20
    assert "review_text_length" in get_top_features("random_forest")[:5]


@pytest.mark.parametrize(
    "name", ["selected_logistic", "random_forest", "boosted_trees"]
)
def test_loaded_model_reproduces_original_scores(
    spark, store, runs, small_tables, name
):
    model = store.load_model(store.model_path(runs[name].run_id))
    assert model.width == 62
    orders_df = read_processed_orders(spark, small_tables)
    scores = dict(
        score_table(
            orders_df.select(*sorted(orders_df.columns)), model, ["row_id"]
        ).collect()
    )
    expected = read_predictions(store, runs[name]).probability
    np.testing.assert_allclose(
        [scores[row_id] for row_id in expected.index], expected, atol=1e-6
    )


def test_unknown_model_parameter_or_run_raises(store):
    with pytest.raises(ValueError, match="Unknown model"):
        Experiment("guesswork")
    with pytest.raises(ValueError, match="Unknown parameters"):
        Experiment("logistic", {"trees": 3})
    with pytest.raises(FileNotFoundError):
        store.load_model("no-such-run")


def test_grid_has_eighteen_distinct_settings():
    settings = {(experiment.model_name, experiment.setting) for experiment in GRID}
    assert len(settings) == 18
    assert {
        ("logistic", "1"),
        ("random_forest", "300/20"),
        ("boosted_trees", "300/0.05"),
    } < settings


def test_penalty_curve_matches_reference_cross_validation(spark, learnable_tables):
    features, labels = brute_force.load_labelled_features(learnable_tables)
    folds = (
        stratified_split(spark, learnable_tables)
        .toArrow()
        .to_pandas()
        .set_index("row_id")
        .sort_index()
        .fold
    )

    def compute_f1(c, fold):
        is_train = folds.notna() & (folds != fold)
        is_val = folds == fold
        scaled = brute_force.standardize(features, features[is_train])
        beta = brute_force.fit_logistic_regression(
            scaled[is_train], labels[is_train], c
        )
        predicted = brute_force.predict_probabilities(scaled, beta) > 0.5
        return [
            2 * (labels * predicted)[mask].sum() / (labels + predicted)[mask].sum()
            for mask in (is_train, is_val)
        ]

    expected = [
        (n, *np.mean([compute_f1(10.0**n, fold) for fold in range(3)], axis=0).tolist())
        for n in range(-4, 3)
    ]
    assert_same_rows(
        validation_curve_penalty(spark, learnable_tables).collect(),
        expected,
        tolerance=1e-3,
    )


def test_depth_validation_curve_shows_overfitting(spark, learnable_tables):
    data = load_prepared_orders(spark, learnable_tables)
    shallow, unlimited = validation_curve(
        data, "balanced_forest", {"trees": 5}, values=[2, 0]
    ).collect()
    assert unlimited.train_f1 > shallow.train_f1
    assert (
        unlimited.train_f1 - unlimited.held_out_f1
        > shallow.train_f1 - shallow.held_out_f1
    )


def test_run_writes_requested_validation_curve_and_oversamples_within_folds(
    spark, learnable_tables, tmp_path
):
    run_store = RunStore(spark, str(tmp_path))
    experiment = Experiment("smote_forest", {"trees": 3})
    run_id = run_experiment(
        load_prepared_orders(spark, learnable_tables),
        experiment,
        run_store,
        with_curve=True,
    )
    curve = sorted(run_store.read_table(run_id, "validation_curve").collect())
    assert [point.value for point in curve] == [3, 5, 10, 15, 20, 30]
    assert curve[-1].train_f1 > curve[-1].held_out_f1 > 0.75


def test_training_jobs_meet_auc_threshold_with_edge_case_rows(spark, learnable_tables):
    train_boosted_trees = partial(
        jobs.train_and_evaluate, experiment=Experiment("boosted_trees", {"trees": 5})
    )
    forest_trainers = (
        jobs.train_smote_forest,
        jobs.train_balanced_forest,
        jobs.train_random_forest,
    )
    trainers = (
        *forest_trainers,
        train_boosted_trees,
        jobs.train_and_evaluate,
        jobs.train_selected_logistic,
    )
    _, labels = brute_force.load_labelled_features(learnable_tables)
    for result_df in map_jobs(
        spark, lambda train: train(spark, learnable_tables), trainers
    ):
        scored = result_df.toArrow().to_pandas()
        assert sorted(scored.row_id) == list(labels.index)
        test = scored.query("split == 'test'")
        assert brute_force.pairwise_auc(test.is_satisfied, test.probability) > 0.85


def test_both_models_rank_known_predictive_feature_first(spark, learnable_tables):
    importances = jobs.feature_importance(spark, learnable_tables).collect()
    assert [row.feature for row in importances if row.rank_no == 1] == [
        "delivery_days"
    ] * 2
    assert "tfidf_norm" not in {row.feature for row in importances}
    assert sum(
        row.importance for row in importances if row.model_name == "random_forest"
    ) == pytest.approx(1)


def test_odds_ratios_match_reference_fit(spark, feature_tables):
    features, labels = brute_force.load_labelled_features(feature_tables)
    beta = brute_force.fit_logistic_regression(
        brute_force.standardize(features, features), labels
    )
    expected = dict(zip([*features.columns, "intercept"], np.exp(beta)))
    assert dict(
        jobs.logistic_coefficients(spark, feature_tables).collect()
    ) == pytest.approx(expected, rel=1e-5)


def test_single_class_input_produces_model_but_no_odds_ratios(spark, tmp_path):
    table_dir = made_up.write_tables(
        tmp_path, {"processed_orders": [(n, 0, "a", 5, 1, n) for n in range(4)]}
    )
    assert jobs.logistic_coefficients(spark, table_dir).count() == 0
    for row in jobs.model_save_and_reload(spark, table_dir).collect():
        assert row.probability_before == row.probability_after == pytest.approx(0.9)


def test_model_trained_from_raw_tables_generalizes(spark, small_tables, tmp_path):
    scored = (
        jobs.raw_tables_to_model(spark, small_tables, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    test = scored.query("split == 'test'")
    assert len(test) == pytest.approx(len(scored) / 5, abs=1)
    assert brute_force.pairwise_auc(test.is_satisfied, test.probability) > 0.7
    assert RunStore(spark, f"{tmp_path}/runs").log().count() == 1


def test_onnx_model_returns_second_column_and_validates_feature_count(spark):
    # This sample model multiplies a 3 x 2 input by [[1, 2], [3, 4], [5, 6]].
    model = OnnxClassifier(spark, get_example("mul_1.onnx"))
    df = create_local_frame(
        spark,
        [(1, 9.0, True), (2, 9.0, None), (3, None, True)],
        "row_id long, a double, b boolean",
    )
    assert score_table(df.coalesce(1), model, ["row_id"]).collect() == [
        (1, 2),
        (2, 0),
        (3, 6),
    ]
    with pytest.raises(ValueError, match="takes 2 features"):
        score_table(df.drop("a"), model, ["row_id"])


def test_onnx_scores_fall_back_to_first_output_without_class_columns():
    assert positive_class_scores(
        [np.array([[0.25], [0.5]]), np.array([7, 8])]
    ).tolist() == [0.25, 0.5]
    assert positive_class_scores(
        [np.array([1, 0]), np.array([[0.25, 0.75], [1, 0]])]
    ).tolist() == [0.75, 0]


def test_model_save_and_reload_preserves_all_scores(spark, small_tables):
    scored = jobs.model_save_and_reload(spark, small_tables).toArrow().to_pandas()
    assert (
        scored.row_id.is_unique
        and len(scored) == read_processed_orders(spark, small_tables).count()
    )
    np.testing.assert_allclose(
        scored.probability_after, scored.probability_before, atol=1e-6, equal_nan=False
    )
    assert (
        brute_force.pairwise_auc(scored.is_satisfied, scored.probability_after) >= 0.75
    )


def test_truncated_forest_uses_node_probabilities_at_given_depth(data, store, runs):
    model = store.load_model(runs["balanced_forest"].run_id)
    scaled_df = data.rows.select("row_id", model.transform.apply().alias("features"))
    scored = (
        model.classifier.with_probabilities_by_depth(
            scaled_df, "features", [0, 2, 6, 30]
        )
        .toArrow()
        .to_pandas()
    )
    scores_by_depth = scored.pivot(
        index="row_id", columns="depth", values="probability"
    )
    for depth in (6, 30):
        np.testing.assert_allclose(
            scores_by_depth[depth],
            read_predictions(store, runs["balanced_forest"]).probability,
        )
    np.testing.assert_allclose(scores_by_depth[0], 0.5, atol=0.03)
    assert 0 < scores_by_depth[2].std() < scores_by_depth[6].std()


def test_forest_size_is_bounded_by_max_rows_and_validated_before_scoring(
    data, monkeypatch
):
    training_set = TrainingSet(data.training_rows, data.transform)
    assert (
        training_set.fitted_rows(families.MAX_FOREST_ROWS, seed=1).vectors
        is training_set.vectors
    )
    model = Experiment(
        "balanced_forest", {"trees": 2, "max_depth": 0, "max_rows": 30}
    ).fit(training_set)
    assert model.classifier.forest.totalNumNodes < 2 * 2 * 30
    assert model.with_probability(data.rows, "features").count() == data.rows.count()
    monkeypatch.setattr(models, "MAX_MODEL_NODES", 3)
    with pytest.raises(ValueError, match="too large"):
        model.with_probability(data.rows, "features")


def test_only_large_forest_fits_block_on_lock(data, monkeypatch):
    monkeypatch.setattr(families, "LARGE_FOREST_NODES", 4)
    training_set = TrainingSet(data.training_rows, data.transform)
    with ThreadPoolExecutor() as pool:
        with families._large_forest_lock:
            large_fit_future = pool.submit(
                Experiment("random_forest", {"trees": 2, "max_depth": 1}).fit,
                training_set,
            )
            for _ in range(3):
                Experiment("random_forest", {"trees": 1, "max_depth": 1}).fit(
                    training_set
                )
            assert not large_fit_future.done()
        assert large_fit_future.result().classifier.forest.getNumTrees == 2


def test_forest_is_deterministic_across_core_counts(spark, monkeypatch):
    features_expr = "array(double(id % 7), double(id % 11)) AS features"
    df = spark.range(10_000).selectExpr(
        "id AS row_id", "int(id % 7 + id % 13 > 9) AS is_satisfied", features_expr
    )
    scores = []
    for num_cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        training_set = TrainingSet(
            df.repartition(num_cores), FeatureTransform.fit_filling(df, ["a", "b"])
        )
        model = Experiment("random_forest", {"trees": 2, "max_depth": 3}).fit(
            training_set
        )
        scores.append(
            model.with_probability(df.where("row_id < 77"), "features").collect()
        )
    assert_same_rows(*scores)


def test_runs_with_same_name_are_distinct_and_best_run_raises_on_empty_log(
    spark, tmp_path
):
    run_store = RunStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no evaluated run"):
        run_store.best_run()
    for run_id, metrics in (
        ("a", {"test_f1": 0.5}),
        ("b", {"test_f1": 0.7}),
        ("c", {}),
    ):
        Experiment("logistic", name="again").record(run_store, run_id, metrics)
    assert [
        row[:2] for row in run_store.leaderboard().orderBy("rank_no").collect()
    ] == [(n, "again") for n in "bac"]
    assert run_store.best_run() == "b"


def test_validation_curves_reuse_fits_when_only_boosting_rounds_differ(
    data, monkeypatch
):
    tree_counts, fit = [], families.BinnedRows.fit
    monkeypatch.setattr(
        families.BinnedRows,
        "fit",
        lambda self, cfg: tree_counts.append(cfg.trees) or fit(self, cfg),
    )
    param_grid = [
        {"trees": trees, "learning_rate": rate}
        for trees, rate in ((3, 0.5), (9, 0.5), (4, 0.3))
    ]
    cv = CrossValidation(
        data, planned=[("boosted_trees", params) for params in param_grid]
    )
    curve_3_rounds, curve_9_rounds, _ = (
        cv.curve("boosted_trees", params, [4]).collect() for params in param_grid
    )
    assert tree_counts == [9, 9, 9, 4, 4, 4]
    assert (
        curve_9_rounds
        != curve_3_rounds
        == validation_curve(data, "boosted_trees", param_grid[0], [4]).collect()
    )


def test_candidate_models_share_one_training_set_and_log_separate_runs(
    spark, learnable_tables, monkeypatch
):
    instances = []
    original_init = TrainingSet.__init__
    monkeypatch.setattr(
        TrainingSet,
        "__init__",
        lambda obj, *args: instances.append(obj) or original_init(obj, *args),
    )
    candidates = [
        Experiment("boosted_trees", {"trees": trees}, name)
        for trees, name in ((1, "few"), (3, "more"))
    ]
    scores_df = jobs.score_with_best_run(
        spark, learnable_tables, experiments=candidates
    )
    assert sorted(scores_df.first().run_names) == ["few", "more"]
    assert len(instances) == 1
