"""Stratified train, validation and test splits with exact sizes, assigned without shuffling the rows.

Each row gets a seeded random value derived from its ID. The values at the split boundary ranks are
computed per class, and each row is assigned by comparing its value with those few thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmood.functions.numbers import deterministic_uniform
from parcelmood.functions.orders import LABEL
from parcelmood.ml.features import ROW_ID
from parcelmood.operators.quantiles import order_statistics

SEED = 42
FOLDS = 3
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def assign_splits(
    df: DataFrame,
    seed: int = SEED,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.2,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Add `split` to rows labeled 0 or 1, and a cross-validation `fold` to the training rows.

    Within each class, holdout sizes are rounded to whole rows, and fold sizes differ by at
    most one. The result depends only on the row IDs and the seed.
    """
    random_value = deterministic_uniform(seed, "split", ROW_ID)

    def get_boundary_ranks(size: Column) -> Column:
        """Return the starting rank of the validation set and of each fold. Test rows rank first."""
        test_size = F.round(size * test_fraction).cast("long")
        holdout_size = test_size + F.round(size * validation_fraction).cast("long")
        return F.array(
            test_size,
            *(
                holdout_size + F.floor((size - holdout_size) * fold / num_folds)
                for fold in range(num_folds)
            ),
        )

    boundaries = order_statistics(
        df.select(LABEL, random_value.alias("draw")),
        "draw",
        get_boundary_ranks,
        [LABEL],
    ).collect()
    boundary_checks = [
        f"int({LABEL} = {row[LABEL]} AND _draw >= {row.value!r}D)"
        for row in sorted(boundaries)
    ]
    bucket = F.col("_part")
    return (
        df.withColumn("_draw", random_value)
        .withColumn("_part", F.expr(" + ".join(["0", *boundary_checks])))
        .withColumn(
            "split",
            F.when(bucket == 0, TEST).when(bucket == 1, VALIDATION).otherwise(TRAIN),
        )
        .withColumn("fold", F.when(bucket >= 2, bucket - 2))
        .drop("_draw", "_part")
    )
