import numpy as np
import pandas as pd
import pytest

from parcelmood.ml import metrics, roc
from parcelmood.operators.frames import create_local_frame
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.settings import MANY_TASKS, session_settings


def create_predictions_df(spark, labels, scores):
    return metrics.with_prediction(
        create_local_frame(
            spark, zip(labels, scores), "is_satisfied int, probability double"
        )
    )


def test_metrics_match_hand_computed_values(spark):
    predictions_df = create_predictions_df(
        spark, [1, 1, 1, 1, 0, 0], [0.9, 0.8, 0.7, 0.5, 0.6, 0.6]
    )
    assert_same_rows(
        metrics.binary_metrics(predictions_df).collect(), [(6, 0.5, 0.6, 0.75, 2 / 3)]
    )
    assert metrics.confusion_matrix(predictions_df).collect() == [
        (0, 0, 0),
        (0, 1, 2),
        (1, 0, 1),
        (1, 1, 3),
    ]
    assert metrics.classification_report(predictions_df).collect() == [
        ("Unsatisfied", 0, 0, 0, 2),
        ("Satisfied", 0.6, 0.75, 0.6667, 4),
        ("accuracy", None, None, 0.5, 6),
        ("macro avg", 0.3, 0.375, 0.3333, 6),
        ("weighted avg", 0.4, 0.5, 0.4444, 6),
    ]


def test_metrics_are_zero_when_denominator_is_zero(spark):
    assert metrics.binary_metrics(
        create_predictions_df(spark, [0, 1], [0.1, 0.1])
    ).collect() == [(2, 0.5, 0, 0, 0)]
    assert metrics.binary_metrics(create_predictions_df(spark, [], [])).collect() == [
        (0, 0, 0, 0, 0)
    ]


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark, either_plan):
    assert roc.roc_auc(
        create_predictions_df(spark, [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])
    ).collect() == [(2, 2, 0.875)]
    assert roc.roc_auc(create_predictions_df(spark, [1], [0.5])).collect() == [
        (1, 0, None)
    ]
    assert roc.roc_auc(create_predictions_df(spark, [], [])).collect() == [(0, 0, None)]


def test_roc_curve_drops_intermediate_points(spark, either_plan):
    predictions_df = create_predictions_df(
        spark, [1, 1, 1, 0, 1, 0, 0], [0.9, 0.8, 0.7, 0.6, 0.6, 0.2, 0.1]
    )
    with session_settings(spark, MANY_TASKS):
        curve = sorted(roc.compute_roc_curve(predictions_df).collect())
    assert curve == [
        (0, None, 0, 0, 0, 0),
        (1, 0.9, 0, 1, 0, 0.25),
        (2, 0.7, 0, 3, 0, 0.75),
        (3, 0.6, 1, 4, 1 / 3, 1),
        (4, 0.1, 3, 4, 1, 1),
    ]


def test_exact_and_approx_auc_match_pairwise_auc(spark, distributed):
    rng = np.random.default_rng(11)
    labels = (rng.random(6000) < 0.8).astype(int)
    signal = rng.normal(size=6000) + labels
    scores_by_group = {
        "smooth": signal,
        "crowded": 0.5 + signal * 1e-12,
        "coarse": np.round(signal),
        "tiny": signal[:7],
    }
    rows = [
        (name, int(label), float(x))
        for name, scores in scores_by_group.items()
        for label, x in zip(labels, scores)
    ]
    scores_df = create_local_frame(
        spark,
        [*rows, ("one class", 0, 0.5)],
        "name string, is_satisfied int, probability double",
    )
    with session_settings(spark, MANY_TASKS):
        exact, approx = (
            {row.name: row[1:] for row in auc_fn(scores_df, ["name"]).collect()}
            for auc_fn in (roc.roc_auc, roc.roc_auc_approx)
        )
    assert exact["one class"] == approx["one class"] == (0, 1, None)
    for name, scores in scores_by_group.items():
        group_labels = pd.Series(labels[: len(scores)])
        expected = (
            group_labels.sum(),
            len(group_labels) - group_labels.sum(),
            brute_force.pairwise_auc(group_labels, pd.Series(scores)),
        )
        assert exact[name] == pytest.approx(expected, abs=1e-12)
        assert approx[name] == pytest.approx(expected, abs=0.005)
