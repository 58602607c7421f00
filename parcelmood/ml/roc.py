"""ROC curve and AUC for any DataFrame with the label and a `probability` or other score."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmood.functions.literals import double_array
from parcelmood.functions.orders import LABEL
from parcelmood.ml.model import PROBABILITY
from parcelmood.operators.frames import create_local_frame
from parcelmood.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from parcelmood.scratch import materialize_if_needed


def roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class sizes and exact AUC per group. Ties count as half; AUC is null if there is only one class."""
    aggs = {"true_positives": running_sum("ones")}
    return (
        with_running_aggregates(
            _count_labels_by_score(scored_df, by), [F.desc("threshold")], aggs, by
        )
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("ones"), F.lit(0)).alias("positives"),
            F.coalesce(F.sum("zeros"), F.lit(0)).alias("negatives"),
            _auc_expr(),
        )
    )


def roc_auc_approx(
    scored_df: DataFrame, by: Sequence[str] = (), max_error: float = 0.005
) -> DataFrame:
    """Compute exact class sizes and AUC within `max_error` per group, in one pass without sorting the input.

    Each class is approximated by evenly spaced quantiles from a sketch. For any score distribution, the
    AUC error is bounded by the sum of the two CDF errors. Each is half a quantile step (at most
    `max_error / 4`) plus the sketch's rank error of `max_error / 10`.
    """
    num_quantiles = math.ceil(2 / max_error)
    quantile_levels = double_array(
        (i + 0.5) / num_quantiles for i in range(num_quantiles)
    )
    approx_quantiles = F.percentile_approx(
        PROBABILITY, quantile_levels, math.ceil(10 / max_error)
    )
    quantiles_df = (
        scored_df.groupBy(*by, LABEL)
        .agg(F.count("*").alias("class_size"), approx_quantiles.alias("quantiles"))
        .select(*by, LABEL, "class_size", F.explode("quantiles").alias(PROBABILITY))
    )
    labels = {"positives": 1, "negatives": 0}
    size_aggs = [
        F.expr(f"max(if({LABEL} = {label}, class_size, 0)) AS {name}")
        for name, label in labels.items()
    ]
    return (
        _count_labels_by_score(quantiles_df, by, *size_aggs)
        .withColumn(
            "true_positives",
            F.sum("ones").over(Window.partitionBy(*by).orderBy(F.desc("threshold"))),
        )
        .groupBy(*by)
        .agg(*(F.max(name).alias(name) for name in labels), _auc_expr())
    )


def compute_roc_curve(scored_df: DataFrame) -> DataFrame:
    """Compute the exact ROC curve from (0, 0): one point per distinct score, except those between equal steps."""
    spark = scored_df.sparkSession
    aggs = {
        "step": running_count(),
        "true_positives": running_sum("ones"),
        "false_positives": running_sum("zeros"),
    }
    steps_df = materialize_if_needed(
        with_running_aggregates(
            _count_labels_by_score(scored_df), [F.desc("threshold")], aggs
        )
    )
    # Always keep the first point. The last is also kept, since it has no next step to match in the anti join.
    next_steps_df = steps_df.filter(F.col("step") > 2).selectExpr(
        "step - 1 AS step", "ones", "zeros"
    )
    vertices_df = steps_df.join(next_steps_df, ["step", "ones", "zeros"], "left_anti")
    origin_df = create_local_frame(
        spark,
        [(0, None, 0, 0)],
        "point_no long, threshold double, false_positives long, true_positives long",
    )
    positives, negatives = scored_df.agg(
        F.count_if(F.col(LABEL) == 1), F.count_if(F.col(LABEL) == 0)
    ).first()
    rates = {
        "fpr": F.try_divide("false_positives", F.lit(negatives)),
        "tpr": F.try_divide("true_positives", F.lit(positives)),
    }
    numbered_df = with_running_aggregates(
        vertices_df, ["step"], {"point_no": running_count()}
    )
    return origin_df.unionByName(numbered_df.select(*origin_df.columns)).withColumns(
        rates
    )


def _count_labels_by_score(
    scored_df: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Count the positive and negative rows at each distinct score."""
    return scored_df.groupBy(*by, F.col(PROBABILITY).alias("threshold")).agg(
        F.count_if(F.col(LABEL) == 1).alias("ones"),
        F.count_if(F.col(LABEL) == 0).alias("zeros"),
        *extra_aggs,
    )


def _auc_expr() -> Column:
    """Build the AUC aggregate: the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    concordant_pairs = F.sum(
        F.col("zeros") * (F.col("true_positives") - F.col("ones") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("ones").cast("double") * F.sum("zeros")
    ).alias("roc_auc")
