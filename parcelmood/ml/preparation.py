"""Training data preparation for the stored dataset, with each step also exposed as a standalone query."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.functions.orders import LABEL
from parcelmood.ml.features import (
    FEATURES,
    ROW_ID,
    FeatureTransform,
    feature_array,
    feature_names,
    filter_labelled,
    profile_features,
)
from parcelmood.ml.moments import balanced_weight, select_top_features, class_size
from parcelmood.ml.splits import SEED, TRAIN, assign_splits
from parcelmood.operators.frames import create_local_frame
from parcelmood.operators.sampling import with_row_hash
from parcelmood.parallel import run_jobs
from parcelmood.scratch import materialize
from parcelmood.sources.dataset import DELIVERY, KEY, read_processed_orders

logger = logging.getLogger(__name__)

SELECTED_FEATURES = 30


@dataclass(frozen=True)
class FeatureRows:
    """Rows with ids, the label and a raw `features` array, plus the transform that imputes missing values."""

    rows: DataFrame
    transform: FeatureTransform

    @property
    def training_rows(self) -> DataFrame:
        return self.rows.filter(F.col("split") == TRAIN)


def feature_rows(dataset: DataFrame, names: list[str], key: str | None) -> DataFrame:
    """Select `row_id`, `features` and any order id, review id, delivery and label columns in the dataset.

    `key` names a unique bigint column. If it is None, `row_id` is derived by hashing the row's values.
    """
    passthrough_cols = [
        name for name in (KEY, "review_id", DELIVERY, LABEL) if name in dataset.columns
    ]
    if key is not None:
        return dataset.select(
            F.col(key).alias(ROW_ID), *passthrough_cols, feature_array(dataset, names)
        )
    return materialize(
        with_row_hash(
            dataset.select(*passthrough_cols, feature_array(dataset, names)), ROW_ID
        )
    )


def prepare_features(
    dataset: DataFrame,
    key: str | None = None,
    seed: int = SEED,
    exclude: Collection[str] = (),
) -> FeatureRows:
    """Filter to labelled rows, fit imputation values, drop constant features and assign splits.

    `exclude` lists additional columns that must not be used as features, such as those derived from the review.
    """
    names = [name for name in feature_names(dataset) if name not in exclude]
    df = feature_rows(filter_labelled(dataset), names, key)
    split_df, transform = run_jobs(
        dataset.sparkSession,
        lambda: assign_splits(df, seed),
        lambda: FeatureTransform.fit_filling(df, names),
    )
    return FeatureRows(split_df, transform)


def count_rows_by_split(prepared: FeatureRows) -> dict[tuple[str, int], int]:
    """Count the rows per split and label, which also shows the class balance."""
    counts = prepared.rows.groupBy("split", LABEL).count().collect()
    return {(split, label): row_count for split, label, row_count in sorted(counts)}


def load_prepared_orders(spark: SparkSession, tables_dir: str) -> FeatureRows:
    """Load the processed orders, prepare their features and assign splits."""
    return prepare_features(read_processed_orders(spark, tables_dir), ROW_ID)


def load_unsplit_orders(spark: SparkSession, tables_dir: str) -> FeatureRows:
    """Load all labelled processed orders and fit imputation values, for jobs that need no holdout set."""
    dataset = filter_labelled(read_processed_orders(spark, tables_dir))
    names = feature_names(dataset)
    df = feature_rows(dataset, names, ROW_ID)
    return FeatureRows(df, FeatureTransform.fit_filling(df, names))


def prepare_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the imputed, unscaled feature matrix with its split assignments.

    Feature names and fill values are stored in the `features` column metadata. Split sizes are logged.
    """
    prepared = load_prepared_orders(spark, tables_dir)
    logger.info("Rows by split and label: %s", count_rows_by_split(prepared))
    transform = prepared.transform
    fill_values = [
        value
        for value, is_used in zip(transform.fill_values, transform.used)
        if is_used
    ]
    features = transform.apply().alias(
        FEATURES, metadata={"names": transform.used_names, "fill_values": fill_values}
    )
    return prepared.rows.select(ROW_ID, KEY, LABEL, "split", features)


def feature_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each feature over the labelled rows: missing values, range, fill value and whether training uses it."""
    dataset = filter_labelled(read_processed_orders(spark, tables_dir))
    names = feature_names(dataset)
    return profile_features(dataset.select(feature_array(dataset, names)), names)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign a split and a fold to every labelled row."""
    return assign_splits(
        filter_labelled(read_processed_orders(spark, tables_dir)).select(ROW_ID, LABEL)
    )


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute and standardize all rows using statistics fitted only on the stored rows (delivery 0)."""
    dataset = read_processed_orders(spark, tables_dir)
    names = feature_names(dataset)
    df = feature_rows(dataset, names, ROW_ID)
    stored_df = df.filter(F.col(DELIVERY) == 0)
    imputer = FeatureTransform.fit_filling(stored_df, names).using(names)
    return df.select(
        ROW_ID,
        DELIVERY,
        imputer.standardized(imputer.moments(stored_df)).apply().alias("scaled"),
    )


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every labelled row with its class proportion and balanced class weight."""
    labelled_df = filter_labelled(read_processed_orders(spark, tables_dir))
    sizes = dict(labelled_df.groupBy(LABEL).count().collect())
    class_share = F.try_divide(class_size(sizes), F.lit(sum(sizes.values())))
    return labelled_df.select(
        ROW_ID,
        LABEL,
        class_share.alias("class_share"),
        balanced_weight(sizes).alias("weight"),
    )


def anova_select(
    spark: SparkSession, tables_dir: str, count: int = SELECTED_FEATURES
) -> DataFrame:
    """Return each non-constant feature's class means and F statistic, and whether it ranks in the top `count`."""
    prepared = load_unsplit_orders(spark, tables_dir)
    names = prepared.transform.names
    non_constant_names = prepared.transform.used_names
    schema = "feature string, mean_unsatisfied double, mean_satisfied double, f_value double, selected boolean"
    if not non_constant_names:
        return create_local_frame(spark, [], schema)
    moments = prepared.transform.moments(prepared.rows)
    means = {
        label: dict(zip(names, stats.mean.tolist()))
        for label, stats in moments.classes.items()
    }
    f_values = {
        name: value
        for name, value in zip(names, moments.f_values())
        if name in non_constant_names
    }
    selected_names = select_top_features(f_values, count)
    rows = [
        (
            name,
            means.get(0, {}).get(name),
            means.get(1, {}).get(name),
            f_value,
            name in selected_names,
        )
        for name, f_value in f_values.items()
    ]
    return create_local_frame(spark, rows, schema)
