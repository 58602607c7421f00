"""Median imputation for numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmood.operators.quantiles import column_medians

# Bounds the relative rank error of `percentile_approx` at 1/4000.
SKETCH_ACCURACY = 4000


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, or None if it has no values. An even count averages the middle two."""
    return column_medians(df, columns).first().asDict()


def approximate_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Estimate each column's median in one pass using a fixed-size quantile sketch."""
    median_exprs = [
        F.percentile_approx(name, 0.5, SKETCH_ACCURACY).alias(name) for name in columns
    ]
    return df.agg(*median_exprs).first().asDict()


def fill_numbers(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls in the named columns. The columns are cast to double, as a median may be fractional."""
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).cast("double"), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def fill_with_indicator(df: DataFrame, column: str, indicator_column: str) -> DataFrame:
    """Add a 0/1 indicator that is 1 where `column` is non-null, then impute `column` with its exact median."""
    flagged_df = df.withColumn(indicator_column, F.col(column).isNotNull().cast("int"))
    return fill_numbers(flagged_df, exact_medians(df, [column]))
