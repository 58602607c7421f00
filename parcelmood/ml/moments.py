"""Per-class feature moments, computed in one pass and reused for scaling, class weights and feature selection."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmood.functions.orders import LABEL


@dataclass(frozen=True)
class Moments:
    """Statistics for one class: row count and per-feature mean, sum of squared deviations, min and max."""

    rows: int
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class ClassMoments:
    """Moments of each non-empty class. Rows with a null label are counted as class 0."""

    classes: dict[int, Moments]

    @classmethod
    def fit(cls, df: DataFrame, features: Column) -> ClassMoments:
        summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
            F.col("vector")
        )
        vectors_df = df.select(
            F.expr(f"int({LABEL} <=> 1) AS label"),
            array_to_vector(features).alias("vector"),
        )
        classes = {}
        for label, (count, mean, variance, mins, maxs) in sorted(
            vectors_df.groupBy("label").agg(summary).collect()
        ):
            sum_squares = variance.toArray() * (count - 1)
            classes[label] = Moments(
                count, mean.toArray(), sum_squares, mins.toArray(), maxs.toArray()
            )
        return cls(classes)

    @property
    def class_sizes(self) -> dict[int, int]:
        return {label: moments.rows for label, moments in self.classes.items()}

    @property
    def row_count(self) -> int:
        return sum(self.class_sizes.values())

    def means(self) -> np.ndarray:
        """Return the means over all rows. A constant feature's mean is exact, so it centres to 0."""
        pooled_mean = (
            sum(stats.mean * stats.rows for stats in self.classes.values())
            / self.row_count
        )
        mins, maxs = self._extremes()
        return np.where(mins < maxs, pooled_mean, mins)

    def deviations(self) -> np.ndarray:
        """Return the population standard deviations over all rows, using 1 for constant features."""
        mins, maxs = self._extremes()
        return np.where(
            mins < maxs,
            np.sqrt((self._between() + self._within()) / self.row_count),
            1.0,
        )

    def f_values(self) -> list[float | None]:
        """Return each feature's one-way ANOVA F statistic.

        It is infinite if the within-class variance is zero, and None with one class or fewer than three rows.
        """
        ss_within = self._within().tolist()
        if len(self.classes) < 2 or self.row_count < 3:
            return [None] * len(ss_within)
        dof_within = self.row_count - 2
        return [
            b / (w / dof_within) if w else math.inf
            for b, w in zip(self._between().tolist(), ss_within)
        ]

    def _extremes(self) -> tuple[np.ndarray, np.ndarray]:
        moments = self.classes.values()
        return np.min([stats.low for stats in moments], axis=0), np.max(
            [stats.high for stats in moments], axis=0
        )

    def _within(self) -> np.ndarray:
        return sum(stats.squares for stats in self.classes.values())

    def _between(self) -> np.ndarray:
        means = self.means()
        return sum(
            stats.rows * (stats.mean - means) ** 2 for stats in self.classes.values()
        )


def select_top_features(f_values: Mapping[str, float | None], count: int) -> list[str]:
    """Return the top `count` features by F statistic, ranking None last and breaking ties by name."""
    return sorted(
        f_values,
        key=lambda name: (f_values[name] is None, -(f_values[name] or 0), name),
    )[:count]


def balanced_weight(class_sizes: Mapping[int, int]) -> Column:
    """Return sample weights that give every class the same total weight and sum to the row count."""
    return float(sum(class_sizes.values())) / (
        len(class_sizes) * class_size(class_sizes)
    )


def class_size(class_sizes: Mapping[int, int]) -> Column:
    """Return a column with the size of each row's class."""
    return (
        F.when(F.col(LABEL) == 1, class_sizes.get(1))
        .otherwise(class_sizes.get(0))
        .cast("long")
    )
