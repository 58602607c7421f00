"""Predefined training jobs that read from a directory of tables.

Jobs that log runs take an optional output directory. Without one, runs are kept only until the application exits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.functions.orders import LABEL
from parcelmood.ml.experiments import (
    CURVE,
    GRID,
    PREDICTIONS,
    Experiment,
    run_experiment,
    run_grid,
    top_features,
    train_for_serving,
)
from parcelmood.ml.families import UNLIMITED_DEPTH
from parcelmood.ml.features import FEATURES, ROW_ID, feature_array
from parcelmood.ml.metrics import PREDICTION
from parcelmood.ml.model import PROBABILITY, score_table
from parcelmood.ml.preparation import (
    prepare_features,
    load_prepared_orders,
    load_unsplit_orders,
)
from parcelmood.ml.runs import RunStore, run_sort_order
from parcelmood.ml.training import TrainingSet
from parcelmood.operators.frames import create_local_frame, union_by_name
from parcelmood.parallel import map_jobs
from parcelmood.plans.assembly import assemble_dataset, stage_transactions_and_reviews
from parcelmood.sources.dataset import KEY, read_processed_orders
from parcelmood.sources.lake import Lake
from parcelmood.sources.tables import replace_table

BASELINE = Experiment("logistic")
# Use a tight tolerance: the coefficients of rare features converge much later than the predictions.
_FULLY_CONVERGED = Experiment("logistic", {"tolerance": 1e-14})
CANDIDATE_EXPERIMENTS = (
    Experiment("logistic", name="baseline"),
    Experiment("boosted_trees", {"learning_rate": 0.05}, name="candidate"),
    Experiment("selected_logistic"),
)


def train_and_evaluate(
    spark: SparkSession,
    tables_dir: str,
    runs_dir: str | None = None,
    experiment: Experiment = BASELINE,
) -> DataFrame:
    """Run one experiment, by default class-balanced logistic regression, and return its predictions."""
    store = RunStore(spark, runs_dir)
    run_id = run_experiment(load_prepared_orders(spark, tables_dir), experiment, store)
    return store.read_table(run_id, PREDICTIONS).select(
        ROW_ID, "split", LABEL, PROBABILITY, PREDICTION
    )


def train_selected_logistic(
    spark: SparkSession, tables_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Train unweighted logistic regression on the features with the highest F-values."""
    return train_and_evaluate(
        spark, tables_dir, runs_dir, Experiment("selected_logistic")
    )


def train_random_forest(
    spark: SparkSession, tables_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Train a random forest without class balancing."""
    return train_and_evaluate(spark, tables_dir, runs_dir, Experiment("random_forest"))


def train_balanced_forest(
    spark: SparkSession, tables_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Train a class-weighted random forest, which improves recall for unsatisfied customers."""
    return train_and_evaluate(
        spark, tables_dir, runs_dir, Experiment("balanced_forest")
    )


def train_smote_forest(
    spark: SparkSession, tables_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Train a random forest on training data balanced by SMOTE oversampling of the minority class."""
    return train_and_evaluate(spark, tables_dir, runs_dir, Experiment("smote_forest"))


def train_boosted_trees(
    spark: SparkSession, tables_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Train a gradient boosting model with many shallow trees."""
    return train_and_evaluate(spark, tables_dir, runs_dir, Experiment("boosted_trees"))


def train_deep_boosted_trees(
    spark: SparkSession, tables_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Train a gradient boosting model with fewer, deeper trees."""
    return train_and_evaluate(
        spark, tables_dir, runs_dir, Experiment("deep_boosted_trees")
    )


def experiment_grid(
    spark: SparkSession, tables_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Compare all 18 default grid configurations on a shared split, ranked by test F1."""
    return run_grid(
        load_prepared_orders(spark, tables_dir), RunStore(spark, runs_dir)
    ).drop("run_id", "run_name")


def grid_validation_curves(
    spark: SparkSession,
    tables_dir: str,
    runs_dir: str | None = None,
    experiments: Sequence[Experiment] = GRID,
) -> DataFrame:
    """Run the grid with a validation curve for each run, and return the union of the stored curves."""
    store = RunStore(spark, runs_dir)
    runs = run_grid(
        load_prepared_orders(spark, tables_dir), store, experiments, with_curves=True
    ).collect()
    is_depth = F.col("parameter") == "max_depth"
    unlimited_label = F.when(
        is_depth & (F.col("value") == UNLIMITED_DEPTH), "unlimited"
    )
    return union_by_name(
        store.read_table(run.run_id, CURVE).select(
            F.lit(run.model_name).alias("model_name"),
            F.lit(run.setting).alias("setting"),
            F.when(is_depth, "max_depth").otherwise("C").alias("param_name"),
            unlimited_label.otherwise(F.expr("format_number(value, '0.####')")).alias(
                "param_value"
            ),
            "train_f1",
            "held_out_f1",
        )
        for run in runs
    )


def score_with_best(
    store: RunStore,
    dataset: DataFrame,
    passthrough_cols: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Score `dataset` with the model of the best logged run by test F1, and write the `predictions` table."""
    scored_df = score_table(
        dataset, store.load_model(store.best_run()), passthrough_cols, "double"
    )
    return replace_table(scored_df, output_dir, PREDICTIONS)


def score_with_best_run(
    spark: SparkSession,
    tables_dir: str,
    runs_dir: str | None = None,
    experiments: Sequence[Experiment] = CANDIDATE_EXPERIMENTS,
) -> DataFrame:
    """Run and log the experiments on a shared split, then score every row, labelled or not, with the best logged run."""
    store = RunStore(spark, runs_dir)
    data = load_prepared_orders(spark, tables_dir)
    training = TrainingSet(data.training_rows, data.transform)
    map_jobs(
        spark,
        lambda experiment: run_experiment(data, experiment, store, training=training),
        experiments,
    )
    scored_df = score_with_best(
        store, read_processed_orders(spark, tables_dir), [ROW_ID, LABEL], store.root
    )
    run_names, f1_scores = zip(
        *store.log()
        .orderBy(*run_sort_order("test_f1"))
        .select("run_name", "test_f1")
        .take(len(experiments))
    )
    return scored_df.join(data.rows.select(ROW_ID, "split"), ROW_ID, "left").select(
        ROW_ID,
        LABEL,
        "split",
        PROBABILITY,
        F.lit(list(run_names)).alias("run_names"),
        F.lit(list(f1_scores)).alias("run_test_f1"),
    )


def linear_model_leaderboard(
    spark: SparkSession, tables_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Run only the grid's six logistic configurations, which are fast to fit, and rank them by validation F1."""
    linear_experiments = [
        experiment
        for experiment in GRID
        if experiment.model_name in ("logistic", "selected_logistic")
    ]
    leaderboard = run_grid(
        load_prepared_orders(spark, tables_dir),
        RunStore(spark, runs_dir),
        linear_experiments,
        "val_f1",
    )
    return leaderboard.drop("run_id", "run_name")


def raw_tables_to_model(
    spark: SparkSession, tables_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build and store the dataset from the raw tables, train the baseline on it and return its predictions."""
    lake = Lake(spark, lake_root, raw_dir=tables_dir)
    stage_transactions_and_reviews(lake)
    assemble_dataset(lake)
    store = RunStore(spark, lake.runs_dir)
    run_id = run_experiment(prepare_features(lake.dataset.read()), BASELINE, store)
    return store.read_table(run_id, PREDICTIONS).select(
        KEY, "review_id", LABEL, "split", PROBABILITY, PREDICTION
    )


def model_save_and_reload(
    spark: SparkSession, tables_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Score every row with the baseline before and after reloading it by run id, as a release check."""
    store = RunStore(spark, runs_dir)
    run_id, trained_model = train_for_serving(
        load_unsplit_orders(spark, tables_dir), BASELINE, store
    )
    loaded_model = store.load_model(run_id)
    dataset = read_processed_orders(spark, tables_dir)
    df = dataset.select(
        ROW_ID, LABEL, feature_array(dataset, loaded_model.transform.names)
    )
    for output_col, model in (
        ("probability_before", trained_model),
        ("probability_after", loaded_model),
    ):
        df = model.with_probability(df, FEATURES).withColumnRenamed(
            PROBABILITY, output_col
        )
    return df.drop(FEATURES)


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each feature's odds ratio for satisfaction, per increase of one standard deviation.

    The baseline is fitted on all labelled rows. With only one class the odds are undefined and the result is empty.
    """
    data = load_unsplit_orders(spark, tables_dir)
    training = TrainingSet(data.rows, data.transform)
    weights = {}
    if len(training.moments.classes) == 2:
        model = _FULLY_CONVERGED.fit(training)
        weights = dict.fromkeys(model.transform.names, 0.0)
        weights.update(
            zip(model.transform.used_names, model.classifier.weights),
            intercept=model.classifier.intercept,
        )
    odds_ratios = [(name, math.exp(weight)) for name, weight in weights.items()]
    return create_local_frame(spark, odds_ratios, "feature string, odds_ratio double")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top feature importances for the baseline and the random forest."""
    data = load_prepared_orders(spark, tables_dir)
    training = TrainingSet(data.training_rows, data.transform)

    def rank_features(model_name: str) -> DataFrame:
        importance_df = top_features(spark, Experiment(model_name).fit(training))
        return importance_df.select(F.lit(model_name).alias("model_name"), "*")

    return union_by_name(map_jobs(spark, rank_features, ("logistic", "random_forest")))
