"""Train, evaluate, save and log a single experiment or a hyperparameter grid."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.ml.curves import CrossValidation
from parcelmood.ml.families import get_model_family
from parcelmood.ml.features import FEATURES
from parcelmood.ml.metrics import (
    binary_metrics,
    classification_report,
    confusion_matrix,
    with_prediction,
)
from parcelmood.ml.model import SatisfactionModel
from parcelmood.ml.preparation import FeatureRows
from parcelmood.ml.roc import roc_auc, compute_roc_curve
from parcelmood.ml.runs import METRIC_PREFIXES, METRICS, RunStore
from parcelmood.ml.splits import TEST
from parcelmood.ml.training import TrainingSet
from parcelmood.operators.frames import create_local_frame
from parcelmood.parallel import DEFAULT_CONCURRENCY, map_jobs, run_jobs
from parcelmood.sources.tables import replace_table

logger = logging.getLogger(__name__)

PREDICTIONS = "predictions"
CURVE = "validation_curve"
TOP_FEATURES = 20


@dataclass(frozen=True)
class Experiment:
    """A model family and its parameter overrides. Unknown parameters raise on construction.

    Runs are logged under `name`, which defaults to the family name.
    """

    model_name: str
    params: Mapping[str, Any] = field(default_factory=dict)
    name: str | None = None

    def __post_init__(self) -> None:
        self.all_params()

    @property
    def setting(self) -> str:
        """A short label built from the override values, such as `200/15`."""
        return "/".join(str(value) for value in self.params.values()) or "default"

    def all_params(self) -> dict[str, Any]:
        return get_model_family(self.model_name).parameters(self.params)

    def fit(self, training: TrainingSet) -> SatisfactionModel:
        return get_model_family(self.model_name).fit(training, self.params)

    def record(
        self, store: RunStore, run_id: str, metrics: Mapping[str, float]
    ) -> None:
        store.record(
            run_id,
            self.name or self.model_name,
            self.model_name,
            self.setting,
            self.all_params(),
            metrics,
        )


# The default grid. The slowest fits are scheduled first so that faster ones can fill idle slots.
GRID = (
    *(
        Experiment("boosted_trees", {"trees": trees, "learning_rate": rate})
        for trees, rate in ((200, 0.1), (300, 0.05), (500, 0.1))
    ),
    *(
        Experiment("deep_boosted_trees", {"trees": trees, "learning_rate": rate})
        for trees, rate in ((200, 0.1), (300, 0.05))
    ),
    *(
        Experiment("random_forest", {"trees": trees, "max_depth": depth})
        for trees, depth in ((100, 10), (200, 15), (300, 20))
    ),
    *(
        Experiment(name, {"trees": trees})
        for name in ("smote_forest", "balanced_forest")
        for trees in (100, 200)
    ),
    *(Experiment("logistic", {"c": c}) for c in (0.1, 1, 10)),
    *(
        Experiment("selected_logistic", {"features_kept": count})
        for count in (20, 30, 50)
    ),
)


def run_experiment(
    data: FeatureRows,
    experiment: Experiment,
    store: RunStore,
    with_curve: bool = False,
    training: TrainingSet | None = None,
) -> str:
    """Fit on the training split, evaluate on the holdout splits, save the results and return the run id.

    Writes tables for the predictions on all rows, the test split's confusion matrix, ROC curve and
    classification report, the top feature importances and, optionally, the validation curve.
    Pass `training` to reuse one training set across experiments on the same `data`.
    """
    model = experiment.fit(training or TrainingSet(data.training_rows, data.transform))
    return _evaluate_and_log(
        data, experiment, model, store, CrossValidation(data) if with_curve else None
    )


def run_grid(
    data: FeatureRows,
    store: RunStore,
    experiments: Sequence[Experiment] = GRID,
    metric: str = "test_f1",
    concurrency: int = DEFAULT_CONCURRENCY,
    with_curves: bool = False,
) -> DataFrame:
    """Run the experiments on a shared split, then write and return a leaderboard ranked by `metric`.

    If `with_curves` is set, each run also writes its validation curve. All curves use the same folds.
    """
    training = TrainingSet(data.training_rows, data.transform)
    configs = [(experiment.model_name, experiment.params) for experiment in experiments]
    cv = CrossValidation(data, concurrency, configs) if with_curves else None

    def fit_and_evaluate(experiment: Experiment) -> str:
        return _evaluate_and_log(data, experiment, experiment.fit(training), store, cv)

    run_ids = map_jobs(store.spark, fit_and_evaluate, experiments, concurrency)
    leaderboard = replace_table(
        store.leaderboard(metric, run_ids), store.root, "leaderboard"
    ).orderBy("rank_no")
    best_run = leaderboard.first()
    logger.info(
        "Best run by %s: %s %s (%s)",
        metric,
        best_run.run_name,
        best_run.setting,
        best_run.run_id,
    )
    return leaderboard


def train_for_serving(
    data: FeatureRows, experiment: Experiment, store: RunStore
) -> tuple[str, SatisfactionModel]:
    """Fit the experiment on all rows with no holdout, save and log it, and return the run id and model."""
    model = experiment.fit(TrainingSet(data.rows, data.transform))
    run_id = uuid.uuid4().hex
    model.save(store.spark, store.model_path(run_id))
    experiment.record(store, run_id, metrics={})
    return run_id, model


def top_features(
    spark: SparkSession, model: SatisfactionModel, count: int = TOP_FEATURES
) -> DataFrame:
    """Return the model's most important features, with columns `rank_no`, `feature` and `importance`."""
    ranked = sorted(
        model.importances().items(), key=lambda entry: (-entry[1], entry[0])
    )[:count]
    rows = [(rank, *entry) for rank, entry in enumerate(ranked, 1)]
    return create_local_frame(
        spark, rows, "rank_no int, feature string, importance double"
    )


def holdout_metrics(predictions: DataFrame) -> dict[str, float]:
    """Compute the five metrics for the validation and test splits, keyed by run log column name."""
    holdout_df = predictions.filter(F.col("split").isin(*METRIC_PREFIXES))
    split_metrics = (
        binary_metrics(holdout_df, ["split"])
        .join(roc_auc(holdout_df, ["split"]), "split")
        .collect()
    )
    return {
        f"{METRIC_PREFIXES[row.split]}_{name}": row[name]
        for row in split_metrics
        for name in METRICS
    }


def _evaluate_and_log(
    data: FeatureRows,
    experiment: Experiment,
    model: SatisfactionModel,
    store: RunStore,
    cv: CrossValidation | None,
) -> str:
    spark, run_id = store.spark, uuid.uuid4().hex
    scored_df = with_prediction(model.with_probability(data.rows, FEATURES)).drop(
        FEATURES, "fold"
    )
    predictions, _ = run_jobs(
        spark,
        lambda: store.write_table(run_id, PREDICTIONS, scored_df),
        lambda: model.save(spark, store.model_path(run_id)),
    )
    test_df = predictions.filter(F.col("split") == TEST)
    metrics, *_ = run_jobs(
        spark,
        lambda: holdout_metrics(predictions),
        lambda: store.write_table(
            run_id, "confusion_matrix", confusion_matrix(test_df)
        ),
        lambda: store.write_table(run_id, "roc_curve", compute_roc_curve(test_df)),
        lambda: store.write_table(
            run_id, "classification_report", classification_report(test_df)
        ),
        lambda: store.write_table(
            run_id, "feature_importance", top_features(spark, model).coalesce(1)
        ),
    )
    if cv is not None:
        store.write_table(
            run_id, CURVE, cv.curve(experiment.model_name, experiment.params)
        )
    experiment.record(store, run_id, metrics)
    logger.info(
        "Run %s of %s %s: %s",
        run_id,
        experiment.model_name,
        experiment.setting,
        metrics,
    )
    return run_id
