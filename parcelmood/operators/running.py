"""Running aggregates over ordered windows that are too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmood.scratch import materialize
from parcelmood.sizing import is_small

_RANGE = "_range"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial result can be combined with the result for preceding rows."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value,
        F.sum,
        lambda offset, partial: F.coalesce(offset + partial, offset, partial),
    )


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_count() -> RunningAggregate:
    """Return an aggregate that computes the one-based row number."""
    return running_sum(F.lit(1))


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    aggs: Mapping[str, RunningAggregate],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each of `aggs`, computed over the group's rows up to and including the current row.

    `order_by` must be unique within a group. Rows are range-partitioned evenly and materialized to keep
    the partition boundaries stable. Each partition is aggregated independently and then combined with
    the offset from the preceding partitions.
    """

    def build_window_exprs(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()
        }

    if is_small(df):
        return df.withColumns(build_window_exprs(*by))

    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(_RANGE, F.spark_partition_id())
    )
    offsets = _compute_range_offsets(partitioned_df, aggs, by)
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in (*by, _RANGE)
    ]
    running_exprs = {
        name: aggs[name].combine(F.col(f"_before_{name}"), col)
        for name, col in build_window_exprs(*by, _RANGE).items()
    }
    joined_df = partitioned_df.join(F.broadcast(offsets), join_condition, "left")
    return joined_df.withColumns(running_exprs).drop(_RANGE, *offsets.columns)


def _compute_range_offsets(
    df: DataFrame, aggs: Mapping[str, RunningAggregate], by: Sequence[str]
) -> DataFrame:
    """Return each group's aggregates over the preceding range partitions.

    Only the first group in a partition can start in an earlier one, so there is at most one row per partition.
    """
    partial_aggs = df.groupBy(*by, _RANGE).agg(
        *(agg.aggregate(agg.value).alias(f"_part_{name}") for name, agg in aggs.items())
    )
    preceding = (
        Window.partitionBy(*by)
        .orderBy(_RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partial_aggs.select(
        *(F.col(name).alias(f"_of_{name}") for name in (*by, _RANGE)),
        *(
            agg.aggregate(f"_part_{name}").over(preceding).alias(f"_before_{name}")
            for name, agg in aggs.items()
        ),
        F.count("*").over(preceding).alias("_earlier_ranges"),
    ).filter("_earlier_ranges > 0")
