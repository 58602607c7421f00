"""Shared helpers for operators on document DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return F.xxhash64(text_or_empty())


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact for all longs."""
    return F.call_function("div", dividend, F.lit(divisor))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def select_documents(
    documents: DataFrame, selection: DataFrame, key_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return the documents matching `selection` with all their columns, each repeated `selection.copies` times.

    `selection` has one row per join key. `key_exprs` computes that key for `documents` and must cover the text.
    Documents are deduplicated by key, keeping the first when ordered by their non-text columns.
    Each task drops its duplicates before the shuffle, so heavily duplicated rows do not cause skew.
    """
    keyed = documents.select(
        F.struct(*(expr.alias(name) for name, expr in key_exprs.items())).alias(
            "identity"
        ),
        F.struct("*").alias("document"),
    )
    copy_counts = selection.filter("copies > 0").select(
        F.struct(*key_exprs).alias("identity"), "copies"
    )
    tiebreaker = F.col("document").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy(tiebreaker))
    deduplicated = (
        keyed.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(copy_counts, "identity")
    )
    return deduplicated.select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document.*")


def add_shuffled_offsets(
    df: DataFrame,
    group_col: str,
    size: Column,
    key_cols: Sequence[str],
    seed: int,
    output_col: str,
) -> DataFrame:
    """Add each row's start offset as `output_col`: the sum of `size` over the preceding rows in its group.

    Rows are ordered pseudorandomly by a seeded hash of `key_cols`. Each group is split into equal hash-range
    buckets that are summed separately, spreading large groups across tasks. `group_col` must not contain nulls.
    """
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 1)
    bucketed = df.withColumn(
        "_slice",
        F.shiftright(F.shiftright(sort_key, 31) * get_shuffle_partitions(df), 32),
    )

    def exclusive_prefix_sum(
        value: Column | str, partition_cols: list[str], *order_cols: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    totals = bucketed.groupBy(group_col, "_slice").agg(F.sum(size).alias("_total"))
    bucket_offsets = totals.select(
        group_col,
        "_slice",
        exclusive_prefix_sum("_total", [group_col], "_slice").alias("_carried"),
    )
    row_offset = F.col("_carried") + exclusive_prefix_sum(
        size, [group_col, "_slice"], sort_key, *key_cols
    )
    return bucketed.join(bucket_offsets, [group_col, "_slice"]).select(
        *df.columns, row_offset.alias(output_col)
    )
