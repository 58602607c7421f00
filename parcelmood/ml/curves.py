"""Validation curves: training and held-out F1 as one parameter varies, to reveal over- and underfitting."""

from __future__ import annotations

import threading
from collections import ChainMap
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from itertools import product
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.ml.families import (
    ModelFamily,
    get_model_family,
    fit_boosted,
    fit_forest,
    effective_tree_depth,
)
from parcelmood.ml.features import FEATURES
from parcelmood.ml.metrics import binary_metrics, with_prediction
from parcelmood.ml.model import BoostedClassifier, ForestClassifier, SatisfactionModel
from parcelmood.ml.preparation import FeatureRows, load_prepared_orders
from parcelmood.ml.splits import FOLDS
from parcelmood.ml.training import TrainingSet
from parcelmood.operators.frames import create_local_frame
from parcelmood.parallel import DEFAULT_CONCURRENCY, map_jobs
from parcelmood.scratch import materialize
from parcelmood.sizing import repartition_for_parallelism


class CrossValidation:
    """Cross-validation folds of the training data, shared by all curves computed from this object.

    Scaling, feature selection, class weights and oversampling are fitted on the training folds only, to avoid
    leakage from the held-out fold. At most `concurrency` fits run at a time across all curves.

    `planned` lists the model names and parameters of upcoming curves. Boosted models that differ only in
    tree count then share a fit, since the smaller ensemble is a prefix of the larger one.
    """

    def __init__(
        self,
        data: FeatureRows,
        concurrency: int = DEFAULT_CONCURRENCY,
        planned: Iterable[tuple[str, Mapping[str, Any]]] = (),
    ) -> None:
        self._spark = data.rows.sparkSession
        self._planned = [
            (name, _get_fixed_params(get_model_family(name), params))
            for name, params in planned
        ]
        self._concurrency = concurrency
        self._turns = threading.Semaphore(concurrency)
        self._rows = train_df = materialize(data.training_rows)
        self._fitted = map_jobs(
            self._spark,
            lambda fold: TrainingSet(
                train_df.filter(F.col("fold") != fold), data.transform
            ),
            range(FOLDS),
        )

    def curve(
        self,
        model_name: str,
        params: Mapping[str, Any] | None = None,
        values: Sequence[float] | None = None,
    ) -> DataFrame:
        """Sweep one hyperparameter with the rest fixed. Returns `parameter`, `value`, `train_f1` and `held_out_f1`."""
        family = get_model_family(model_name)
        fixed_params = _get_fixed_params(family, params)
        variants = self._sharing_fits(model_name, fixed_params)
        values = family.sweep if values is None else values
        settings = {
            value: effective_tree_depth(value) if family.swept == "max_depth" else value
            for value in values
        }
        sorted_settings = tuple(sorted(set(settings.values())))
        # The deepest forest contains all shallower ones, so one fit per fold covers every depth.
        fit_groups = (
            [sorted_settings]
            if family.fitter is fit_forest
            else [(setting,) for setting in reversed(sorted_settings)]
        )

        def evaluate(trial: tuple[tuple, int]) -> dict[tuple, float]:
            fit_settings, fold = trial
            cache_key = (
                "f1",
                model_name,
                fit_settings,
                *(tuple(variant.items()) for variant in variants),
            )
            f1_by_variant = self._fitted[fold].shared(
                cache_key,
                lambda: self._fit_and_score(family, variants, fit_settings, fold),
            )
            return f1_by_variant[variants.index(fixed_params)]

        f1 = ChainMap(
            *map_jobs(
                self._spark,
                evaluate,
                product(fit_groups, range(FOLDS)),
                self._concurrency,
            )
        )

        def mean_f1(value: float, held_out: bool) -> float:
            return fmean(
                f1.get((settings[value], fold, held_out), 0.0) for fold in range(FOLDS)
            )

        points = [
            (family.swept, float(value), mean_f1(value, False), mean_f1(value, True))
            for value in values
        ]
        return create_local_frame(
            self._spark,
            points,
            "parameter string, value double, train_f1 double, held_out_f1 double",
        )

    def _sharing_fits(
        self, model_name: str, fixed_params: dict[str, Any]
    ) -> list[dict[str, Any]]:
        """Return `fixed_params` and the planned parameter sets that can share its fits, by ascending tree count."""
        if get_model_family(model_name).fitter is not fit_boosted:
            return [fixed_params]
        planned = (params for name, params in self._planned if name == model_name)
        tree_counts = {
            params["trees"]
            for params in (fixed_params, *planned)
            if {**params, "trees": fixed_params["trees"]} == fixed_params
        }
        return [
            {**fixed_params, "trees": num_trees} for num_trees in sorted(tree_counts)
        ]

    def _fit_and_score(
        self,
        family: ModelFamily,
        variants: Sequence[Mapping[str, Any]],
        fit_settings: tuple,
        fold: int,
    ) -> list[dict[tuple, float]]:
        """Fit the last variant with the last value in `fit_settings`, and return the F1 scores of every variant."""
        with self._turns:
            model = family.fit(
                self._fitted[fold], {**variants[-1], family.swept: fit_settings[-1]}
            )
        truncated_models = [
            _truncate_ensemble(model, variant["trees"]) for variant in variants[:-1]
        ]
        return [
            self._f1(variant_model, fit_settings, fold)
            for variant_model in (*truncated_models, model)
        ]

    def _f1(
        self, model: SatisfactionModel, fit_settings: tuple, fold: int
    ) -> dict[tuple, float]:
        """Return F1 scores keyed by (setting, fold, held_out)."""
        df = self._rows.withColumn("held_out", F.col("fold") == fold)
        if isinstance(model.classifier, ForestClassifier):
            scaled = repartition_for_parallelism(df).withColumn(
                FEATURES, model.transform.apply()
            )
            scored = model.classifier.with_probabilities_by_depth(
                scaled, FEATURES, fit_settings
            )
            scored = scored.withColumnRenamed("depth", "setting")
        else:
            scored = model.with_probability(df, FEATURES).withColumn(
                "setting", F.explode(F.lit(list(fit_settings)))
            )
        metrics = binary_metrics(
            with_prediction(scored), ["setting", "held_out"]
        ).collect()
        return {(row.setting, fold, row.held_out): row.f1 for row in metrics}


def validation_curve(
    data: FeatureRows,
    model_name: str,
    params: Mapping[str, Any] | None = None,
    values: Sequence[float] | None = None,
) -> DataFrame:
    """Compute a single validation curve using `CrossValidation`."""
    return CrossValidation(data).curve(model_name, params, values)


def validation_curve_penalty(
    spark: SparkSession, tables_dir: str, model_name: str = "logistic"
) -> DataFrame:
    """Compute a logistic model's validation curve over C, where a smaller C means stronger regularization."""
    curve = validation_curve(load_prepared_orders(spark, tables_dir), model_name)
    return curve.selectExpr(
        "int(rint(log10(value))) AS log10_c", "train_f1", "held_out_f1"
    )


def validation_curve_depth(
    spark: SparkSession, tables_dir: str, model_name: str = "random_forest"
) -> DataFrame:
    """Compute a tree model's validation curve over maximum depth, where 0 means unlimited."""
    curve = validation_curve(load_prepared_orders(spark, tables_dir), model_name)
    return curve.selectExpr("int(value) AS max_depth", "train_f1", "held_out_f1")


def _get_fixed_params(
    family: ModelFamily, params: Mapping[str, Any] | None
) -> dict[str, Any]:
    return {
        name: value
        for name, value in family.parameters(params).items()
        if name != family.swept
    }


def _truncate_ensemble(model: SatisfactionModel, num_trees: int) -> SatisfactionModel:
    """Keep a boosted model's first `num_trees` trees. A degenerate fit has no trees and is returned unchanged."""
    if not isinstance(model.classifier, BoostedClassifier):
        return model
    return replace(
        model,
        classifier=replace(model.classifier, trees=model.classifier.trees[:num_trees]),
    )
