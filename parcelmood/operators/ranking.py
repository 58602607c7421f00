"""Value counts and top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmood.scratch import materialize_if_needed


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of each group, with a one-based `rank_no`.

    Each task keeps only its local top `k` rows per group before the shuffle.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def count_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the `row_count` of each non-null value in `column`."""
    return (
        df.dropna(subset=column)
        .groupBy(*by, column)
        .agg(F.count("*").alias("row_count"))
    )


def most_frequent_values(
    df: DataFrame, column: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` most frequent non-null values with `row_count` and `rank_no`; smaller values win ties."""
    return top_k_rows(
        count_values(df, column, by), [F.desc("row_count"), column], k, by
    )


def value_proportions(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value with its `row_count` and its `share` of the non-null rows."""
    counts = materialize_if_needed(count_values(df, column))
    return counts.withColumn(
        "share", F.col("row_count") / counts.agg(F.sum("row_count")).scalar()
    )
