"""Standardized training data, partitioned for iterative fitting and shared across models."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Hashable
from typing import Any, NamedTuple, TypeVar

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmood.functions.orders import LABEL
from parcelmood.ml.features import FEATURES, ROW_ID, FeatureTransform
from parcelmood.ml.model import VECTOR
from parcelmood.ml.oversampling import generate_synthetic_rows
from parcelmood.operators.sampling import sample_exact_size
from parcelmood.scratch import checkpoint

Shared = TypeVar("Shared")

# Keep the partition count low: fitting runs hundreds of short stages, each merging statistics from every partition.
FEWEST_PARTITION_ROWS = 2_500
USUAL_PARTITIONS = 8
MOST_PARTITION_ROWS = 250_000


class FitInput(NamedTuple):
    """The input to a model fit, with the schema of `TrainingSet.vectors`, and its row count."""

    vectors: DataFrame
    size: int

    def arrays(self) -> DataFrame:
        """Return `vectors` with the standardized feature vector converted to the array column `features`."""
        return self.vectors.select(
            ROW_ID, LABEL, vector_to_array(F.col(VECTOR)).alias(FEATURES)
        )


class TrainingSet:
    """Training rows, their moments and the scaling fitted on them. Fit inputs are materialized lazily."""

    def __init__(self, rows: DataFrame, imputer: FeatureTransform) -> None:
        self.moments = imputer.moments(rows)
        self.transform = imputer.standardized(self.moments)
        self._rows = rows.select(ROW_ID, LABEL, FEATURES)
        self._locks: dict[Hashable, threading.Lock] = {}
        self._shared: dict[Hashable, Any] = {}

    @property
    def vectors(self) -> DataFrame:
        """`row_id`, the label and the standardized features of all rows, backed by a reliable checkpoint."""
        return self.shared(
            "vectors",
            lambda: _laid_out(self._standardized(self._rows), self.moments.row_count),
        )

    @property
    def is_learnable(self) -> bool:
        """Whether both classes are present and at least one feature is usable."""
        return len(self.moments.classes) == 2 and any(self.transform.used)

    @property
    def prior_log_odds(self) -> float:
        """The log odds of class 1, smoothed so that they are finite even with one class."""
        class_sizes = self.moments.class_sizes
        return math.log((class_sizes.get(1, 0) + 0.5) / (class_sizes.get(0, 0) + 0.5))

    def shared(self, key: Hashable, compute: Callable[[], Shared]) -> Shared:
        """Return the cached value for `key`, computing it only once even across concurrent fits."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._shared:
                self._shared[key] = compute()
            return self._shared[key]

    def fitted_rows(
        self, max_rows: int | None, seed: int, oversample: bool = False
    ) -> FitInput:
        """Return all rows, or a seeded sample of `max_rows` if there are more.

        With `oversample`, synthetic minority rows are added to balance the classes before sampling.
        """
        class_sizes = self.moments.class_sizes
        row_count = (
            2 * max(class_sizes.values()) if oversample else self.moments.row_count
        )

        def balance_classes() -> FitInput:
            original_df = FitInput(self.vectors, self.moments.row_count).arrays()
            synthetic_df = generate_synthetic_rows(
                original_df, class_sizes, seed
            ).selectExpr(f"-1 - synthetic_no AS {ROW_ID}", LABEL, FEATURES)
            return FitInput(
                _laid_out(original_df.unionByName(synthetic_df), row_count), row_count
            )

        def get_full_input() -> FitInput:
            return (
                self.shared(("oversampled", seed), balance_classes)
                if oversample
                else FitInput(self.vectors, row_count)
            )

        def sample_input() -> FitInput:
            # Sampling depends only on row IDs, so without oversampling, unsampled rows skip scaling and repartitioning.
            sampled_df = sample_exact_size(
                get_full_input().arrays() if oversample else self._rows,
                max_rows,
                seed,
                ROW_ID,
            )
            return FitInput(
                _laid_out(
                    sampled_df if oversample else self._standardized(sampled_df),
                    max_rows,
                ),
                max_rows,
            )

        within_limit = max_rows is None or row_count <= max_rows
        return (
            get_full_input()
            if within_limit
            else self.shared(("sampled", max_rows, seed, oversample), sample_input)
        )

    def _standardized(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(FEATURES, self.transform.apply())


def _laid_out(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by row ID, convert the features to vectors and checkpoint the result.

    Partitioning depends only on the row IDs and row count, so seeded sampling is reproducible on any cluster.
    """
    num_partitions = max(1, min(USUAL_PARTITIONS, row_count // FEWEST_PARTITION_ROWS))
    num_partitions = max(num_partitions, math.ceil(row_count / MOST_PARTITION_ROWS))
    partitioned_df = (
        rows.select(ROW_ID, LABEL, FEATURES)
        .repartition(num_partitions, ROW_ID)
        .sortWithinPartitions(ROW_ID)
    )
    return checkpoint(
        partitioned_df.select(
            ROW_ID, LABEL, array_to_vector(F.col(FEATURES)).alias(VECTOR)
        )
    )
