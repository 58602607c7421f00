"""The scoring stream, instrumented with latency metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelmood.ml.model import Scorer
from parcelmood.operators.joins import lookup_join
from parcelmood.parallel import run_jobs
from parcelmood.streaming.monitoring import latency_histogram, latency_report
from parcelmood.streaming.scoring import ScoringOutputs, start_scoring
from parcelmood.streaming.state import AggregateStateStore
from parcelmood.streaming.windows import SLIDE, WINDOW_END, sum_by_keys


class InstrumentedConsumer:
    """A scoring consumer that writes under `root` and updates a latency histogram and quantiles per micro-batch."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.outputs = ScoringOutputs(spark, root)
        self._quantiles_dir = f"{root}/latency_quantiles"
        self._histogram = AggregateStateStore(
            spark,
            f"{root}/latency_histogram",
            F.lit(0),
            lambda partials: sum_by_keys(partials, "bucket_no", "upper_bound"),
        )

    def start(
        self,
        messages: DataFrame,
        model: Scorer,
        trigger_interval: str | None = None,
        response_sink: Callable[[DataFrame], None] | None = None,
    ) -> StreamingQuery:
        """Start scoring messages with `start_scoring`, publishing latency metrics for each micro-batch."""
        return start_scoring(
            messages, model, self.outputs, trigger_interval, response_sink, self.publish
        )

    def publish(self, timings: DataFrame, batch_id: str) -> None:
        """Update the latency metrics with one micro-batch's timings. Replaying the latest batch is idempotent."""
        run_jobs(
            self.spark,
            lambda: self._histogram.add(latency_histogram(timings), batch_id),
            lambda: latency_report().publish(timings, batch_id, self._quantiles_dir),
        )

    def read_histogram(self) -> DataFrame:
        return self._histogram.read(
            latency_histogram(self.outputs.read_timings([])).schema
        )

    def read_quantiles(self) -> DataFrame:
        return latency_report().read(self.spark, self._quantiles_dir)

    def read_latencies(self) -> DataFrame:
        """Join each message's timing to the published metrics of the first one-minute sliding window containing it."""
        timings = self.outputs.read_timings().withColumnRenamed("ts", "handled_at")
        windowed_df = timings.withColumn(
            WINDOW_END, F.window("handled_at", SLIDE)["end"]
        )
        return lookup_join(windowed_df, self.read_quantiles(), WINDOW_END).select(
            *windowed_df.columns, "requests", "p95", "p99"
        )
