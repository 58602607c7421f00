"""Windowed counts that accept arbitrarily late data without unbounded state.

A watermark would drop late rows, and a streaming aggregation without one would keep every window
in its state store indefinitely. Instead, counts are stored in hourly partitions. Each micro-batch is
merged into the partitions it affects, and only those are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelmood.functions.times import hour_key
from parcelmood.operators.frames import create_local_frame
from parcelmood.sources import files
from parcelmood.streaming.runner import start_stream
from parcelmood.streaming.state import AggregateStateStore, replace_partitions

WINDOW_SECONDS = 60
SLIDE_SECONDS = 5
SLIDE = f"{SLIDE_SECONDS} seconds"
WINDOW_END = "window_end"

_HOUR = "hour"


@dataclass(frozen=True)
class WindowedReport:
    """A windowed aggregation that can be updated incrementally.

    `count` computes additive aggregates per `time` and `keys`, and `finish` converts them to rows of `schema`.
    """

    time: str
    keys: Sequence[str]
    count: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    schema: str

    def compute(self, df: DataFrame) -> DataFrame:
        """Compute the report on a static DataFrame."""
        return self.finish(self.count(df))

    def start(
        self, stream: DataFrame, output_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that keeps the `windows` table in `output_dir` up to date."""
        return start_stream(
            stream,
            lambda df, batch_id: self.publish(df, batch_id, output_dir),
            output_dir,
            interval,
        )

    def publish(self, df: DataFrame, batch_id: str, output_dir: str) -> None:
        """Merge a micro-batch and rewrite the affected partitions. Replaying the latest batch is idempotent."""
        hour = hour_key(F.col(self.time))
        store = AggregateStateStore(
            df.sparkSession,
            f"{output_dir}/counts",
            hour,
            lambda counts: sum_by_keys(counts, self.time, *self.keys),
        )
        replace_partitions(
            self.finish(store.add(self.count(df), batch_id)),
            {_HOUR: hour},
            f"{output_dir}/windows",
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return the published windows, or an empty DataFrame if there are none yet."""
        path = f"{output_dir}/windows"
        if not files.exists(spark, path):
            return create_local_frame(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(path).drop(_HOUR)


def aggregate_sliding_windows(
    df: DataFrame, time_col: str, keys: Sequence[str], counts: Mapping[str, Column]
) -> DataFrame:
    """Compute the additive aggregates in `counts` per `window_end` and `keys`.

    Rows are pre-aggregated per slide interval, so only the partial counts are expanded into twelve windows each.
    """
    partial_counts = df.groupBy(
        F.window(time_col, SLIDE)["start"].alias("slice"), *keys
    ).agg(*(count.alias(name) for name, count in counts.items()))
    window_end = F.window("slice", f"{WINDOW_SECONDS} seconds", SLIDE)["end"]
    return sum_by_keys(
        partial_counts.withColumn(WINDOW_END, window_end).drop("slice"),
        WINDOW_END,
        *keys,
    )


def sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum all other columns."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys)
    )
