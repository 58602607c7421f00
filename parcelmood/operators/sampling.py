"""Seeded, exact-size sampling that is independent of input partitioning and row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmood.functions.literals import quoted
from parcelmood.functions.numbers import deterministic_uniform
from parcelmood.operators.ranking import top_k_rows

COPIES_PER_TASK = 100_000


def with_row_hash(df: DataFrame, name: str) -> DataFrame:
    """Add a 64-bit row ID by hashing the row's values and its index among duplicate rows.

    Duplicates are counted before the shuffle and re-expanded in chunks, so a heavily duplicated row
    does not cause skew by ending up in a single task.
    """
    columns = [quoted(column) for column in df.columns]
    counts = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    unskewed_df = counts.filter(F.col("_copies") <= COPIES_PER_TASK).withColumn(
        "_first", F.lit(1).cast("long")
    )
    skewed_df = (
        counts.filter(F.col("_copies") > COPIES_PER_TASK)
        .withColumn(
            "_first", F.explode(F.expr(f"sequence(1L, _copies, {COPIES_PER_TASK}L)"))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first", *columns
        )
    )
    duplicate_indices = F.expr(
        f"sequence(_first, least(_first + {COPIES_PER_TASK - 1}, _copies))"
    )
    # xxhash64 skips nulls, so add null flags to distinguish (null, 1) from (1, null).
    hash_args = ", ".join(
        [*columns, *(f"isnull({column})" for column in columns), "_copy"]
    )
    return (
        unskewed_df.unionByName(skewed_df)
        .withColumn("_copy", F.explode(duplicate_indices))
        .selectExpr(*columns, f"xxhash64({hash_args}) AS {quoted(name)}")
    )


def sample_exact_size(
    df: DataFrame, size: int, seed: int, key: str | None = None
) -> DataFrame:
    """Sample `min(size, row_count)` rows uniformly without replacement, with a one-based `rank_no`.

    Pass a unique `key` if one exists. Otherwise, an extra shuffle assigns distinct IDs to duplicate
    rows so that each can be sampled separately.
    """
    row_count = df.count()
    keyed_df = (
        df.withColumn("_identity", F.col(key))
        if key
        else with_row_hash(df, "_identity")
    )
    # Pre-filter, as only the smallest draws are selected. The probability that fewer than `size` pass is below 1e-80.
    threshold = (2 * size + 400) / max(row_count, 1)
    candidates = keyed_df.withColumn(
        "_draw", deterministic_uniform(seed, "sample", "_identity")
    ).filter(F.col("_draw") < threshold)
    return top_k_rows(candidates, ["_draw", "_identity"], size).drop(
        "_draw", "_identity"
    )
