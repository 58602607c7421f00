"""Table-level descriptive statistics. Missing values must be null, as produced by the readers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelmood.functions.literals import quoted, sql_text
from parcelmood.operators.frames import melt, append_null_row
from parcelmood.operators.imputation import SKETCH_ACCURACY
from parcelmood.operators.joins import lookup_join
from parcelmood.operators.quantiles import QUARTILES, quantiles
from parcelmood.scratch import checkpoint, materialize_if_needed

WHISKER_IQR_MULTIPLIER = 1.5


def profile_columns(df: DataFrame, count_characters: bool = False) -> DataFrame:
    """Return `column_name`, `row_count` and `null_count` for each column, computed in a single pass.

    If `count_characters` is set, add `total_chars`, the total number of code points in each string column.
    """
    profile_structs = []
    for field in df.schema:
        column = quoted(field.name)
        stat_exprs = [
            f"{sql_text(field.name)} AS column_name",
            "count(*) AS row_count",
            f"count(*) - count({column}) AS null_count",
        ]
        if count_characters:
            is_string = isinstance(field.dataType, StringType)
            total_chars = (
                f"coalesce(sum(char_length({column})), 0)"
                if is_string
                else "bigint(NULL)"
            )
            stat_exprs.append(f"{total_chars} AS total_chars")
        profile_structs.append(f"struct({', '.join(stat_exprs)})")
    return df.selectExpr(f"array({', '.join(profile_structs)}) AS profile").select(
        F.inline("profile")
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    long_df = melt(append_null_row(df.select(*columns)), columns)
    stats = long_df.groupBy("column_name").agg(
        *_basic_statistics(), F.stddev_samp("value").alias("stddev")
    )
    return stats.join(
        quantiles(long_df, "value", QUARTILES, ["column_name"]), "column_name", "left"
    ).select("column_name", "n", "mean", "stddev", "min_value", *QUARTILES, "max_value")


def describe_approximately(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact count, mean, min and max, and approximate quartiles, per group and column in one pass."""
    approx_quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), SKETCH_ACCURACY
    )
    quartile_cols = [
        approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)
    ]
    return (
        melt(df, columns, by)
        .groupBy(*by, "column_name")
        .agg(*_basic_statistics(), *quartile_cols)
        .select(*by, "column_name", "n", "mean", "min_value", *QUARTILES, "max_value")
    )


def compute_box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Return box plot statistics per group: `n`, exact quartiles and whiskers.

    The whiskers are the most extreme values within 1.5 * IQR of the box. `df` is scanned more than once.
    """
    values = df.select(by, F.col(value).cast("double").alias("value")).dropna()
    margin = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    inlier_value = F.when(
        F.col("value").between(F.col("q1") - margin, F.col("q3") + margin),
        F.col("value"),
    )
    return (
        lookup_join(
            values,
            materialize_if_needed(quantiles(values, "value", QUARTILES, [by])),
            by,
            "inner",
        )
        .groupBy(by)
        .agg(
            F.count("*").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
        )
    )


def compute_histogram(
    df: DataFrame, value: str, bins: int, weight: str | None = None
) -> DataFrame:
    """Count integer values in equal-width bins from the minimum to the maximum, including empty bins.

    Bins are assigned with integer arithmetic, so a value on an edge always falls in the upper bin,
    except for the maximum, which falls in the last bin. A single distinct value is centered in a
    range of width 1. If `weight` is given, each row is weighted by that column.
    """
    row_count = F.sum(weight) if weight else F.count("*")
    counts = checkpoint(
        df.groupBy(F.col(value).cast("long").alias("value")).agg(
            row_count.alias("row_count")
        )
    )
    counts = counts.dropna()
    min_value, max_value = counts.agg(F.min("value"), F.max("value")).first()
    if min_value == max_value:
        start, span, bin_no = (min_value or 0) - 0.5, 1, F.lit(bins // 2)
    else:
        start, span = min_value, max_value - min_value
        bin_no = F.expr(
            f"least({bins} * (value - {min_value}L) DIV {span}L, {bins - 1})"
        )

    def bin_edge(index: Column) -> Column:
        return float(start) + index * float(span) / bins

    empty_bins = df.sparkSession.range(0, 0 if min_value is None else bins, 1, 1)
    return (
        counts.select(bin_no.cast("int").alias("bin_no"), "row_count")
        .unionByName(empty_bins.selectExpr("int(id) AS bin_no", "0L AS row_count"))
        .groupBy("bin_no")
        .agg(
            bin_edge(F.col("bin_no")).alias("bin_start"),
            bin_edge(F.col("bin_no") + 1).alias("bin_end"),
            F.sum("row_count").alias("row_count"),
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of each ordered column pair, using rows where both are non-null.

    The result is null if either column is constant over those rows. The upper triangle of the matrix
    is computed in a single pass and then mirrored.
    """
    pair_exprs = ", ".join(
        f"{a}, {b}, double({quoted(columns[a])}), double({quoted(columns[b])})"
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    )
    pair_count = len(columns) * (len(columns) + 1) // 2
    coefficient = F.expr(
        "CASE WHEN min(x) < max(x) AND min(y) < max(y) "
        "THEN try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))) END"
    )
    triangle = (
        append_null_row(df.select(*columns))
        .selectExpr(f"stack({pair_count}, {pair_exprs}) AS (a, b, x, y)")
        .selectExpr("a", "b", "nvl2(y, x, NULL) AS x", "nvl2(x, y, NULL) AS y")
        .groupBy("a", "b")
        .agg(F.count("x").alias("n"), coefficient.alias("r"))
    )
    column_names = F.lit(list(columns))
    return triangle.selectExpr(
        "explode(array_distinct(array(array(a, b), array(b, a)))) AS cell", "n", "r"
    ).select(
        column_names[F.col("cell")[0]].alias("column_a"),
        column_names[F.col("cell")[1]].alias("column_b"),
        "n",
        F.expr("if(abs(r) > 1, sign(r), r)").alias("correlation"),
    )


def _basic_statistics() -> list[Column]:
    return [
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
