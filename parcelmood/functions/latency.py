"""Cumulative latency histograms. Counts are additive, so they can be merged across tasks and time windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket upper bounds in seconds. An additional +Inf bucket counts all observations.
BUCKET_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)

BUCKET_COLUMNS = tuple(f"bucket_{i}" for i in range(1, len(BUCKET_BOUNDS) + 2))
TOTAL_COLUMN = BUCKET_COLUMNS[-1]


def bucket_counts(seconds: Column) -> dict[str, Column]:
    """Return aggregates that count latencies at or below each bound, keyed by bucket column name."""
    bounded_counts = [F.count_if(seconds <= bound) for bound in BUCKET_BOUNDS]
    return dict(zip(BUCKET_COLUMNS, [*bounded_counts, F.count(seconds)]))


def bucket_quantile(quantile: float) -> Column:
    """Estimate a latency quantile in seconds from a row's bucket columns. Empty histograms return null.

    Interpolates linearly within the first bucket whose cumulative count reaches the target rank.
    Quantiles in the +Inf bucket cannot be interpolated and are capped at the last finite bound.
    """
    rank = f"{quantile!r}D * {TOTAL_COLUMN}"
    branches = [f"WHEN {TOTAL_COLUMN} = 0 THEN NULL"]
    lower, prev_count = 0.0, "0"
    for upper, count in zip(BUCKET_BOUNDS, BUCKET_COLUMNS):
        fraction = f"({rank} - {prev_count}) / ({count} - {prev_count})"
        branches.append(
            f"WHEN {count} >= {rank} THEN {lower}D + ({upper}D - {lower}D) * {fraction}"
        )
        lower, prev_count = upper, count
    return F.expr(f"CASE {' '.join(branches)} ELSE {BUCKET_BOUNDS[-1]}D END")
