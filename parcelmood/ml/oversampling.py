"""Balancing classes with synthetic minority rows (SMOTE; Chawla et al., 2002)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.functions.numbers import deterministic_uniform
from parcelmood.functions.orders import LABEL
from parcelmood.ml.features import FEATURES, ROW_ID
from parcelmood.ml.neighbours import NEIGHBOUR_ID, TARGET_RECALL, nearest_neighbours
from parcelmood.ml.preparation import load_unsplit_orders
from parcelmood.ml.splits import SEED
from parcelmood.operators.joins import lookup_join
from parcelmood.operators.running import running_count, with_running_aggregates
from parcelmood.scratch import materialize, materialize_if_needed

NEIGHBOURS = 5


def minority_label(class_sizes: Mapping[int, int]) -> int:
    """Return the label of the minority class, or 0 on a tie."""
    return int(class_sizes.get(1, 0) < class_sizes.get(0, 0))


def generate_synthetic_rows(
    df: DataFrame,
    class_sizes: Mapping[int, int],
    seed: int = SEED,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Generate enough minority rows to balance the classes, or none if there are fewer than two minority rows.

    Each is interpolated at a random `gap` between a random minority row and one of its five approximate
    nearest neighbours. `df` must be standardized so that no feature dominates the distances.
    """
    label = minority_label(class_sizes)
    size = class_sizes.get(label, 0)
    minority_df = _materialize_class_features(df, label)
    draws_df = df.sparkSession.range(
        class_sizes[1 - label] - size if size > 1 else 0
    ).select(
        F.col("id").alias("synthetic_no"),
        (F.floor(deterministic_uniform(seed, "row", "id") * size) + 1).alias(
            "position"
        ),
        (
            F.floor(
                deterministic_uniform(seed, "neighbour", "id")
                * min(NEIGHBOURS, size - 1)
            )
            + 1
        ).alias("rank_no"),
        deterministic_uniform(seed, "gap", "id").alias("gap"),
    )
    positions_df = with_running_aggregates(
        minority_df.select(ROW_ID), [ROW_ID], {"position": running_count()}
    )
    neighbours_df = nearest_neighbours(minority_df, NEIGHBOURS, seed, recall)
    pairs_df = materialize_if_needed(
        draws_df.join(positions_df, "position").join(neighbours_df, [ROW_ID, "rank_no"])
    )
    neighbour_features_df = minority_df.select(
        F.col(ROW_ID).alias(NEIGHBOUR_ID), F.col(FEATURES).alias("far_end")
    )
    interpolated = F.zip_with(
        FEATURES, "far_end", lambda start, end: start + F.col("gap") * (end - start)
    )
    return (
        lookup_join(pairs_df, neighbour_features_df, NEIGHBOUR_ID, "inner")
        .join(minority_df, ROW_ID)
        .select(
            "synthetic_no",
            F.lit(label).alias(LABEL),
            ROW_ID,
            NEIGHBOUR_ID,
            "gap",
            interpolated.alias(FEATURES),
        )
    )


def minority_neighbours(
    spark: SparkSession, tables_dir: str, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return each minority row's five approximate nearest neighbours within the minority class."""
    df, class_sizes = _standardized_orders(spark, tables_dir)
    return nearest_neighbours(
        _materialize_class_features(df, minority_label(class_sizes)),
        NEIGHBOURS,
        SEED,
        recall,
    )


def smote_oversample(
    spark: SparkSession, tables_dir: str, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return the synthetic rows needed to balance the processed orders, in standardized units."""
    return generate_synthetic_rows(
        *_standardized_orders(spark, tables_dir), recall=recall
    )


def _materialize_class_features(df: DataFrame, label: int) -> DataFrame:
    return materialize(df.filter(F.col(LABEL) == label).select(ROW_ID, FEATURES))


def _standardized_orders(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, dict[int, int]]:
    prepared = load_unsplit_orders(spark, tables_dir)
    moments = prepared.transform.moments(prepared.rows)
    transform = prepared.transform.using(prepared.transform.names).standardized(moments)
    return prepared.rows.withColumn(FEATURES, transform.apply()), moments.class_sizes
