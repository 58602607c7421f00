"""Exact quantiles for groups of any size, without sorting or shuffling the raw values.

Spark's `percentile` collects all distinct values of a group in one task. Instead, the first pass
here only counts values in ordered bands (value ranges), with partial aggregation before the shuffle.
The counts identify the bands that contain a target rank, and only those are recounted at higher
precision. Every other band is collapsed to a single weighted value, which preserves the values at
the target ranks. Counts and day numbers need one pass, most measures need two, and the maximum is four.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from parcelmood.functions.literals import double_array
from parcelmood.functions.numbers import DOUBLE_BITS, to_significant_bits
from parcelmood.operators.frames import melt
from parcelmood.scratch import checkpoint
from parcelmood.sizing import is_small

Ranks = Callable[[Column], Column]
"""Maps a group's size to an array of zero-based positions in its sorted values."""

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Band precision for each pass, in significant bits. A band splits into about 2**14 finer bands.
BAND_BITS = (11, 25, 39, DOUBLE_BITS)
# Bands with at most this many rows are resolved directly to their individual values.
RESOLVED_BAND_ROWS = 20_000
MAX_BROADCAST_BANDS = 5_000


def quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with non-null values, with an exact quantile for each entry in `probabilities`.

    Quantiles are linearly interpolated at position `q * (n - 1)` of the sorted values. `df` may be
    scanned more than once.
    """
    prob_array = double_array(probabilities.values())

    def target_ranks(size: Column) -> Column:
        return F.flatten(
            F.transform(
                prob_array,
                lambda q: F.array(F.floor(q * (size - 1)), F.ceil(q * (size - 1))),
            )
        )

    weighted_df = _weighted_values(df, value, by, target_ranks)
    quantiles_df = weighted_df.groupBy(*by).agg(
        F.percentile("_value", prob_array, F.col("_rows")).alias("_found")
    )
    return quantiles_df.select(
        *by, *(F.col("_found")[i].alias(name) for i, name in enumerate(probabilities))
    )


def column_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with the exact median of each column, or null if the column is all null."""
    medians = quantiles(
        melt(df, columns, by), "value", {"median": 0.5}, [*by, "column_name"]
    )
    pivot_exprs = [
        F.max(F.when(F.col("column_name") == name, F.col("median"))).alias(name)
        for name in columns
    ]
    return medians.groupBy(*by).agg(*pivot_exprs)


def order_statistics(
    df: DataFrame, value: str, ranks: Ranks, by: Sequence[str] = ()
) -> DataFrame:
    """Return the values at the given ranks as `by`, `rank_no` (the index in the ranks array) and `value`.

    A rank that is out of range for its group produces no row.
    """
    ranked_df = _with_rank_bounds(_weighted_values(df, value, by, ranks), by)
    return (
        ranked_df.select(
            "*", F.posexplode(ranks(F.col("_size"))).alias("rank_no", "_rank")
        )
        .filter(_contains_rank(F.col("_rank")))
        .select(*by, "rank_no", F.col("_value").alias("value"))
    )


def equal_frequency_bins(
    df: DataFrame, value: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Split each group into at most `bins` bins with similar row counts, in a single pass.

    Returns `by`, `highest` and `row_count`. Values with the same first three significant digits may
    share a bin regardless of its size.
    """
    bands = _with_rank_bounds(
        _count_bands(_select_non_null_values(df, value, by), by, BAND_BITS[0]), by
    )
    midpoint_fraction = (F.col("_end") - F.col("_rows") / 2) / F.col("_size")
    return (
        bands.groupBy(*by, F.floor(midpoint_fraction * bins).alias("_bin"))
        .agg(F.max("_highest").alias("highest"), F.sum("_rows").alias("row_count"))
        .drop("_bin")
    )


def _select_non_null_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    return df.select(*by, F.col(value).cast("double").alias("_value")).dropna(
        subset="_value"
    )


def _weighted_values(
    df: DataFrame, value: str, by: Sequence[str], ranks: Ranks
) -> DataFrame:
    """Reduce each group to a bounded set of (`_value`, `_rows`) pairs that is exact at the target ranks."""
    values = _select_non_null_values(df, value, by)
    if is_small(df):
        return values.withColumn("_rows", F.lit(1).cast("long"))

    bands = _count_bands(values, by, BAND_BITS[0])
    for bits, next_bits in pairwise(BAND_BITS):
        is_unresolved = (F.col("_value") < F.col("_highest")) & F.exists(
            ranks(F.col("_size")), _contains_rank
        )
        flagged_bands = checkpoint(
            _with_rank_bounds(bands, by).select(
                *bands.columns, is_unresolved.alias("_open")
            )
        )
        unresolved = flagged_bands.filter("_open")
        bands = flagged_bands.filter("NOT _open").drop("_open")
        largest_bands = unresolved.orderBy(F.desc("_rows")).take(
            MAX_BROADCAST_BANDS + 1
        )
        if not largest_bands:
            break
        if len(largest_bands) <= MAX_BROADCAST_BANDS:
            values = _filter_unresolved_groups(values, by, largest_bands)
            unresolved = F.broadcast(unresolved)
        values = _filter_to_bands(values, unresolved, by, bits)
        can_resolve = largest_bands[0]["_rows"] <= RESOLVED_BAND_ROWS
        bands = bands.unionByName(
            _count_bands(values, by, DOUBLE_BITS if can_resolve else next_bits)
        )
        if can_resolve:
            break
    return bands.select(*by, "_value", "_rows")


def _count_bands(values: DataFrame, by: Sequence[str], bits: int) -> DataFrame:
    """Aggregate to one row per group and band, using the band's minimum as its representative value."""
    return values.groupBy(
        *by, to_significant_bits(F.col("_value"), bits).alias("_band")
    ).agg(
        F.min("_value").alias("_value"),
        F.max("_value").alias("_highest"),
        F.count("*").alias("_rows"),
    )


def _filter_unresolved_groups(
    values: DataFrame, by: Sequence[str], unresolved: list[Row]
) -> DataFrame:
    """Filter out resolved groups up front, which is much cheaper than dropping them in the join."""
    for name in by:
        values = values.filter(
            F.col(name).isin(list({band[name] for band in unresolved}))
            | F.col(name).isNull()
        )
    return values


def _filter_to_bands(
    values: DataFrame, bands: DataFrame, by: Sequence[str], bits: int
) -> DataFrame:
    keys = bands.select("_band", *(F.col(name).alias(f"_of_{name}") for name in by))
    same_group = [F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in by]
    return values.join(
        keys,
        [*same_group, to_significant_bits(F.col("_value"), bits) == F.col("_band")],
        "left_semi",
    )


def _with_rank_bounds(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `_size` (the group's total row count) and `_end` (the row's exclusive upper rank bound)."""
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy("_value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {
            "_end": F.sum("_rows").over(running_window),
            "_size": F.sum("_rows").over(group_window),
        }
    )


def _contains_rank(rank: Column) -> Column:
    return (rank >= F.col("_end") - F.col("_rows")) & (rank < F.col("_end"))
