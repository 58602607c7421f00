"""Convert dataset columns to model inputs through imputation, standardization and feature selection."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import compress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from parcelmood.functions.literals import sql_double
from parcelmood.functions.orders import LABEL
from parcelmood.ml.moments import ClassMoments
from parcelmood.operators.frames import build_cast_sql, create_local_frame
from parcelmood.operators.quantiles import quantiles
from parcelmood.sources.batches import BATCH_ID
from parcelmood.sources.dataset import DELIVERY, ROUTE
from parcelmood.sources.schemas import TEXT_IDS

ROW_ID = "row_id"
FEATURES = "features"

# Identifiers, metadata columns, the label and the review score it is derived from.
NON_FEATURES = frozenset(
    {
        ROW_ID,
        *TEXT_IDS,
        "order_item_id",
        DELIVERY,
        BATCH_ID,
        ROUTE,
        LABEL,
        "review_score",
    }
)


def feature_names(dataset: DataFrame) -> list[str]:
    """Return the dataset's feature column names in schema order."""
    return [name for name in dataset.columns if name not in NON_FEATURES]


def filter_labelled(dataset: DataFrame) -> DataFrame:
    return dataset.filter(F.col(LABEL).isin(0, 1))


def feature_array(dataset: DataFrame, names: Sequence[str]) -> Column:
    """Assemble the named columns into an array of doubles. True is 1; missing or non-numeric inputs are null."""
    fields = {field.name: field for field in dataset.schema}
    cast_exprs = [
        build_cast_sql(fields[name], DoubleType()) if name in fields else "NULL"
        for name in names
    ]
    return _sql_double_array(cast_exprs).alias(FEATURES)


def explode_features(df: DataFrame) -> DataFrame:
    """Explode the feature arrays into one (`position`, `value`) row per element."""
    return df.select(F.posexplode_outer(FEATURES).alias("position", "value"))


class FeatureStats(NamedTuple):
    """A feature's null count and, unless all values are null, its min, max and exact median."""

    missing: int
    min_value: float | None = None
    max_value: float | None = None
    fill_value: float | None = None

    @property
    def varies(self) -> bool:
        return self.min_value != self.max_value


def compute_feature_stats(df: DataFrame, num_features: int) -> list[FeatureStats]:
    """Compute per-feature statistics. One aggregation covers binary features; only the rest need quantiles."""
    count_exprs = [
        F.expr(f"count_if(value {predicate})")
        for predicate in ("IS NULL", "= 0", "= 1", "NOT IN (0, 1)")
    ]
    value_counts = explode_features(df).groupBy("position").agg(*count_exprs).collect()
    stats = [FeatureStats(0)] * num_features
    non_binary_positions = []
    for position, null_count, zero_count, one_count, non_binary_count in sorted(
        value_counts
    ):
        stats[position] = FeatureStats(null_count)
        if non_binary_count:
            non_binary_positions.append(position)
        elif zero_count or one_count:
            median = 0.5 if zero_count == one_count else float(one_count > zero_count)
            stats[position] = FeatureStats(
                null_count, float(not zero_count), float(one_count > 0), median
            )
    if non_binary_positions:
        non_binary_df = explode_features(
            df.select(
                _sql_double_array(
                    f"get({FEATURES}, {i})" for i in non_binary_positions
                ).alias(FEATURES)
            )
        )
        for index, *values in quantiles(
            non_binary_df, "value", {"min": 0, "max": 1, "median": 0.5}, ["position"]
        ).collect():
            stats[non_binary_positions[index]] = FeatureStats(
                stats[non_binary_positions[index]].missing, *values
            )
    return stats


def profile_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each feature's null count, min, max and exact median. `kept` flags non-constant features."""
    feature_stats = compute_feature_stats(df, len(names))
    return create_local_frame(
        df.sparkSession,
        [
            (name, feature_no, *stats, stats.varies)
            for feature_no, (name, stats) in enumerate(zip(names, feature_stats), 1)
        ],
        "feature string, feature_no int, missing bigint, min_value double, max_value double, fill_value double, "
        "kept boolean",
    )


@dataclass(frozen=True)
class FeatureTransform:
    """The imputation, scaling and selection applied to raw features before classification.

    Each list has one entry per input feature, so unselected features keep their position in a request.
    """

    names: list[str]
    fill_values: list[float]
    means: list[float]
    deviations: list[float]
    used: list[bool]

    @classmethod
    def fit_filling(cls, df: DataFrame, names: Sequence[str]) -> FeatureTransform:
        """Fit exact-median imputation (0 if all values are null) and select non-constant features, without scaling."""
        num_features = len(names)
        feature_stats = compute_feature_stats(df, num_features)
        fill_values = [stats.fill_value or 0.0 for stats in feature_stats]
        used = [stats.varies for stats in feature_stats]
        return cls(
            list(names), fill_values, [0.0] * num_features, [1.0] * num_features, used
        )

    @property
    def used_names(self) -> list[str]:
        return list(compress(self.names, self.used))

    def using(self, names: Collection[str]) -> FeatureTransform:
        return replace(self, used=[name in names for name in self.names])

    def moments(self, df: DataFrame) -> ClassMoments:
        """Compute the class moments of all features in `df`, after imputation and before scaling."""
        return ClassMoments.fit(df, _sql_double_array(self._filled(FEATURES)))

    def standardized(self, moments: ClassMoments) -> FeatureTransform:
        """Return a copy that also centres and scales by `moments`, or `self` if their row count is 0."""
        if not moments.row_count:
            return self
        return replace(
            self,
            means=moments.means().tolist(),
            deviations=moments.deviations().tolist(),
        )

    def apply(self, features_col: str = FEATURES) -> Column:
        """Return the selected features of the array column `features_col`, imputed and scaled."""
        operands = zip(
            self._filled(features_col),
            map(sql_double, self.means),
            map(sql_double, self.deviations),
        )
        scaled_exprs = [
            f"({value} - {mean}) / {stddev}" for value, mean, stddev in operands
        ]
        return _sql_double_array(compress(scaled_exprs, self.used))

    def _filled(self, features_col: str) -> list[str]:
        return [
            f"coalesce(get({features_col}, {i}), {sql_double(fill)})"
            for i, fill in enumerate(self.fill_values)
        ]


def _sql_double_array(exprs: Iterable[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(exprs)}) AS ARRAY<DOUBLE>)")
