"""Classification metrics for any DataFrame with the label column and a binary `prediction` column.

All metrics derive from the four confusion matrix counts, so each takes one aggregation. A zero denominator gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmood.functions.numbers import ratio_or_zero, round_half_even
from parcelmood.functions.orders import LABEL
from parcelmood.ml.model import PROBABILITY

PREDICTION = "prediction"
THRESHOLD = 0.5
CLASS_NAMES = ("Unsatisfied", "Satisfied")
REPORTED_DECIMALS = 4

_CONFUSION_CELLS = [(label, prediction) for label in (0, 1) for prediction in (0, 1)]
_CLASS_SCORES = ("precision", "recall", "f1")


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a `prediction` column that predicts class 1 where its probability exceeds `THRESHOLD`."""
    return scored_df.withColumn(
        PREDICTION, (F.col(PROBABILITY) > THRESHOLD).cast("int")
    )


def binary_metrics(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the row count `n`, accuracy, and positive-class precision, recall and F1 for each group."""
    scores = [score.alias(name) for name, score in _class_scores(1).items()]
    return _confusion_counts(predictions, group_cols).select(
        *group_cols, "n", _accuracy().alias("accuracy"), *scores
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return the row count for each of the four (label, prediction) pairs, including zero counts."""
    cells = ", ".join(
        f"{label}, {prediction}, cell_{label}{prediction}"
        for label, prediction in _CONFUSION_CELLS
    )
    return _confusion_counts(predictions).selectExpr(
        f"stack({len(_CONFUSION_CELLS)}, {cells}) AS (label, prediction, row_count)"
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per class, followed by accuracy and the macro and weighted averages."""
    total = F.col("n")
    null_score = F.lit(None).cast("double")
    negative_scores = _class_scores(0)
    positive_scores = _class_scores(1)
    macro_avg = {
        name: (negative_scores[name] + positive_scores[name]) / 2
        for name in _CLASS_SCORES
    }
    weighted_avg = {
        name: ratio_or_zero(
            negative_scores[name] * _support(0) + positive_scores[name] * _support(1),
            total,
        )
        for name in _CLASS_SCORES
    }

    def build_row(name: str, scores: dict[str, Column], support: Column) -> Column:
        rounded = [
            round_half_even(scores.get(metric, null_score), REPORTED_DECIMALS).alias(
                metric
            )
            for metric in _CLASS_SCORES
        ]
        return F.struct(
            F.lit(name).alias("row_name"), *rounded, support.alias("support")
        )

    report_rows = F.array(
        build_row(CLASS_NAMES[0], negative_scores, _support(0)),
        build_row(CLASS_NAMES[1], positive_scores, _support(1)),
        build_row("accuracy", {"f1": _accuracy()}, total),
        build_row("macro avg", macro_avg, total),
        build_row("weighted avg", weighted_avg, total),
    )
    return _confusion_counts(predictions).select(F.inline(report_rows))


def _confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    count_exprs = [
        F.expr(
            f"count_if({LABEL} = {label} AND {PREDICTION} = {prediction}) AS cell_{label}{prediction}"
        )
        for label, prediction in _CONFUSION_CELLS
    ]
    return predictions.groupBy(*group_cols).agg(F.count("*").alias("n"), *count_exprs)


def _confusion_cell(label: int, prediction: int) -> Column:
    return F.col(f"cell_{label}{prediction}")


def _support(label: int) -> Column:
    return _confusion_cell(label, 0) + _confusion_cell(label, 1)


def _accuracy() -> Column:
    return ratio_or_zero(_confusion_cell(0, 0) + _confusion_cell(1, 1), F.col("n"))


def _class_scores(label: int) -> dict[str, Column]:
    true_positives = _confusion_cell(label, label)
    actual = _support(label)
    predicted = _confusion_cell(0, label) + _confusion_cell(1, label)
    return {
        "precision": ratio_or_zero(true_positives, predicted),
        "recall": ratio_or_zero(true_positives, actual),
        "f1": ratio_or_zero(2 * true_positives, predicted + actual),
    }
