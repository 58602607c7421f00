"""Model families and their default hyperparameters."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmood.functions.orders import LABEL
from parcelmood.ml.boosting import (
    MAX_BINS,
    PARTITION_ROWS,
    BinnedRows,
    partition_count,
    task_count,
)
from parcelmood.ml.growing import BoostingParams
from parcelmood.ml.model import (
    VECTOR,
    ForestClassifier,
    LinearClassifier,
    SatisfactionModel,
)
from parcelmood.ml.moments import balanced_weight, select_top_features
from parcelmood.ml.preparation import SELECTED_FEATURES
from parcelmood.ml.splits import SEED
from parcelmood.ml.training import TrainingSet

UNLIMITED_DEPTH = 0
# MLlib's maximum tree depth, used when unlimited depth is requested.
DEEPEST_TREE = 30
MAX_ITERATIONS = 2000
# Default caps on the number of labelled rows used for fitting. Every row is still scored and evaluated.
MAX_FOREST_ROWS = 50_000
MAX_BOOSTED_ROWS = 2_000_000
LARGE_FOREST_NODES = 1_000_000

_WEIGHT = "weight"
_COLUMNS = {"featuresCol": VECTOR, "labelCol": LABEL, "weightCol": _WEIGHT}
_NO_VARIANCE = 1e-14

_large_forest_lock = threading.Lock()
# PCA's pure-Java LAPACK initializes shared constants without a lock and exits the JVM on an invalid value.
_decomposition_lock = threading.Lock()


def fit_logistic(
    training: TrainingSet,
    c: float,
    balanced: bool,
    features_kept: int | None,
    tolerance: float,
) -> SatisfactionModel:
    """Fit L2-regularized logistic regression, minimizing `c * sum(log_loss) + sum(coefficients ** 2) / 2`.

    The indicator and amount features are so correlated that the solver would need hundreds of iterations.
    Fitting on their principal components takes a few dozen. The projection is only a rotation, so it changes
    neither the penalty nor the optimum, and the coefficients are rotated back afterwards.
    """
    transform = training.transform
    input_names = transform.used_names
    if features_kept is not None:
        f_values = dict(zip(transform.names, training.moments.f_values()))
        transform = transform.using(
            select_top_features(
                {name: f_values[name] for name in input_names}, features_kept
            )
        )
    indices = [input_names.index(name) for name in transform.used_names]
    axes, projected_df = training.shared(
        ("rotated", *indices),
        lambda: _project_onto_principal_axes(training.vectors, indices),
    )
    lr_model = LogisticRegression(
        **_COLUMNS,
        regParam=1 / (c * training.moments.row_count),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
    ).fit(_prepare_instances(projected_df, training, balanced))
    weights = axes @ lr_model.coefficients.toArray()
    return SatisfactionModel(
        transform, LinearClassifier(weights.tolist(), lr_model.intercept)
    )


def fit_forest(
    training: TrainingSet,
    trees: int,
    max_depth: int,
    min_leaf_rows: int,
    balancing: str | None,
    max_rows: int | None,
    seed: int,
) -> SatisfactionModel:
    """Fit a random forest. `balancing` is None, `weights` for class weights or `smote` for SMOTE oversampling.

    Deep trees grow with the row count, so larger inputs are downsampled to `max_rows`. Potentially large
    forests are fitted one at a time.
    """
    if balancing not in (None, "weights", "smote"):
        raise ValueError(f"Unknown way of balancing classes: {balancing}")
    sample = training.fitted_rows(max_rows, seed, oversample=balancing == "smote")
    depth = effective_tree_depth(max_depth)
    max_nodes = 2 * trees * min(2**depth, sample.size // min_leaf_rows)
    with _large_forest_lock if max_nodes > LARGE_FOREST_NODES else nullcontext():
        forest = RandomForestClassifier(
            **_COLUMNS,
            numTrees=trees,
            maxDepth=depth,
            minInstancesPerNode=min_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=seed,
        ).fit(_prepare_instances(sample.vectors, training, balancing == "weights"))
    return SatisfactionModel(training.transform, ForestClassifier(forest))


def fit_boosted(
    training: TrainingSet,
    max_depth: int,
    max_bins: int,
    max_rows: int | None,
    partition_rows: int,
    **parameters: Any,
) -> SatisfactionModel:
    """Fit gradient-boosted trees on log loss, subsampling rows and features per tree.

    Larger inputs are downsampled to `max_rows`. `partition_rows` affects the execution plan, not the model.
    """
    boosting = BoostingParams(max_depth=effective_tree_depth(max_depth), **parameters)

    def bin_rows() -> BinnedRows:
        sample = training.fitted_rows(max_rows, boosting.seed)
        num_partitions = partition_count(sample.size, partition_rows)
        coalesced_df = sample.arrays().coalesce(num_partitions)
        return BinnedRows.of(coalesced_df, training.prior_log_odds, max_bins).in_tasks(
            task_count(num_partitions)
        )

    binned_rows = training.shared(
        ("binned", max_bins, max_rows, partition_rows, boosting.seed), bin_rows
    )
    return SatisfactionModel(training.transform, binned_rows.fit(boosting))


def effective_tree_depth(max_depth: int) -> int:
    """Return the depth limit to apply, mapping `UNLIMITED_DEPTH` to MLlib's maximum."""
    return DEEPEST_TREE if max_depth == UNLIMITED_DEPTH else max_depth


@dataclass(frozen=True)
class ModelFamily:
    """A fit function, its default parameters, and the parameter sweep for its validation curve."""

    fitter: Callable[..., SatisfactionModel]
    defaults: Mapping[str, Any]
    swept: str
    sweep: tuple

    def parameters(self, overrides: Mapping[str, Any] | None = None) -> dict[str, Any]:
        unknown = sorted(set(overrides or ()) - set(self.defaults))
        if unknown:
            raise ValueError(
                f"Unknown parameters {unknown}; choose from {sorted(self.defaults)}"
            )
        return {**self.defaults, **(overrides or {})}

    def fit(
        self, training: TrainingSet, overrides: Mapping[str, Any] | None = None
    ) -> SatisfactionModel:
        """Fit a model. On degenerate training data, it predicts the smoothed prior of class 1 for every row."""
        parameters = self.parameters(overrides)
        if training.is_learnable:
            return self.fitter(training, **parameters)
        prior_classifier = LinearClassifier(
            [0.0] * sum(training.transform.used), training.prior_log_odds
        )
        return SatisfactionModel(training.transform, prior_classifier)


_PENALTIES = ("c", (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0, 100.0))
_FOREST_DEPTHS = (3, 5, 10, 15, 20, 30)
_LOGISTIC = {"c": 1.0, "tolerance": 1e-7}
_BOOSTING = {
    "penalty": 1.0,
    "learning_rate": 0.1,
    "row_share": 0.8,
    "feature_share": 0.8,
    "max_leaves": None,
    "max_bins": MAX_BINS,
    "max_rows": MAX_BOOSTED_ROWS,
    "partition_rows": PARTITION_ROWS,
    "seed": SEED,
}
_FOREST = {"max_depth": 15, "max_rows": MAX_FOREST_ROWS, "seed": SEED}
_BALANCED_FOREST = {"trees": 150, "min_leaf_rows": 1, **_FOREST}

FAMILIES = {
    "logistic": ModelFamily(
        fit_logistic,
        {**_LOGISTIC, "balanced": True, "features_kept": None},
        *_PENALTIES,
    ),
    "selected_logistic": ModelFamily(
        fit_logistic,
        {**_LOGISTIC, "balanced": False, "features_kept": SELECTED_FEATURES},
        *_PENALTIES,
    ),
    "random_forest": ModelFamily(
        fit_forest,
        {"trees": 200, "min_leaf_rows": 5, "balancing": None, **_FOREST},
        "max_depth",
        (*_FOREST_DEPTHS, UNLIMITED_DEPTH),
    ),
    "balanced_forest": ModelFamily(
        fit_forest,
        {**_BALANCED_FOREST, "balancing": "weights"},
        "max_depth",
        _FOREST_DEPTHS,
    ),
    "smote_forest": ModelFamily(
        fit_forest,
        {**_BALANCED_FOREST, "balancing": "smote"},
        "max_depth",
        _FOREST_DEPTHS,
    ),
    "boosted_trees": ModelFamily(
        fit_boosted,
        {"trees": 300, "max_depth": 6, "min_leaf_weight": 1.0, **_BOOSTING},
        "max_depth",
        (2, 3, 5, 7, 10, 15),
    ),
    "deep_boosted_trees": ModelFamily(
        fit_boosted,
        {"trees": 200, "max_depth": 10, "min_leaf_weight": 3.0, **_BOOSTING},
        "max_depth",
        (2, 5, 10, 15, 20, UNLIMITED_DEPTH),
    ),
}


def get_model_family(model_name: str) -> ModelFamily:
    if model_name not in FAMILIES:
        raise ValueError(
            f"Unknown model {model_name!r}; choose from {', '.join(FAMILIES)}"
        )
    return FAMILIES[model_name]


def _prepare_instances(
    vectors_df: DataFrame, training: TrainingSet, balanced: bool
) -> DataFrame:
    """Add the weight column, and set label metadata so that MLlib need not scan for the number of classes."""
    weight = balanced_weight(training.moments.class_sizes) if balanced else F.lit(1.0)
    label = F.col(LABEL).alias(
        LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    return vectors_df.select(label, VECTOR, weight.alias(_WEIGHT))


def _project_onto_principal_axes(
    vectors_df: DataFrame, indices: list[int]
) -> tuple[np.ndarray, DataFrame]:
    """Run PCA on the features at `indices` and return the principal axes and the projected rows.

    Zero-variance components are dropped: they carry no signal, so regularization sets their coefficients to 0.
    """
    sliced_df = (
        VectorSlicer(inputCol=VECTOR, outputCol="chosen", indices=indices)
        .transform(vectors_df)
        .drop(VECTOR)
    )
    with _decomposition_lock:
        pca_model = PCA(k=len(indices), inputCol="chosen", outputCol="components").fit(
            sliced_df
        )
    rank = max(
        1, np.count_nonzero(pca_model.explainedVariance.toArray() > _NO_VARIANCE)
    )
    component_slicer = VectorSlicer(
        inputCol="components", outputCol=VECTOR, indices=list(range(rank))
    )
    return pca_model.pc.toArray()[:, :rank], component_slicer.transform(
        pca_model.transform(sliced_df)
    )
