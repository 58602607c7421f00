"""Dashboard metrics for the scoring service: running totals, and rates and latencies over a one-minute window.

Each job processes the available data and returns its output table. Rerun it with the same
`output_dir` to process new rows incrementally, or pass a trigger `interval` to run it until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelmood.functions.latency import (
    BUCKET_BOUNDS,
    BUCKET_COLUMNS,
    TOTAL_COLUMN,
    bucket_counts,
    bucket_quantile,
)
from parcelmood.functions.numbers import sum_or_zero
from parcelmood.functions.times import seconds_between
from parcelmood.reports.service import UNKNOWN_ENDPOINT
from parcelmood.scratch import cached, create_scratch_dir
from parcelmood.sizing import coalesce_for_write
from parcelmood.sources.tables import replace_table, stream_table, table_path
from parcelmood.streaming.requests import SERVED_WIDTH, decode, status
from parcelmood.streaming.runner import start_stream
from parcelmood.streaming.state import AggregateStateStore
from parcelmood.streaming.windows import (
    SLIDE,
    SLIDE_SECONDS,
    WINDOW_END,
    WINDOW_SECONDS,
    WindowedReport,
    sum_by_keys,
    aggregate_sliding_windows,
)

DASHBOARD_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
NO_RESPONSE_CODE = 0
# Bounds the sketch's relative rank error at 1/10000, regardless of how often it is merged.
LATENCY_SKETCH_ACCURACY = 10_000

_TOTALS = "totals"
_ENDPOINT_PARTITIONS = 64


def status_counts(messages: DataFrame, width: int) -> DataFrame:
    """Count messages and their feature rows by status."""
    return (
        decode(messages, width)
        .groupBy(status())
        .agg(
            F.count("*").alias("messages"),
            sum_or_zero("row_count").alias("feature_rows"),
        )
    )


def latency_histogram(request_log: DataFrame) -> DataFrame:
    """Return a cumulative latency histogram, one row per bucket, with the overall count and sum."""
    latency = F.col("latency_seconds")
    counts = [count.alias(name) for name, count in bucket_counts(latency).items()]
    bounds = [*(f"{bound}D" for bound in BUCKET_BOUNDS), "NULL"]
    buckets = ", ".join(
        f"{n}, {bound}, {name}"
        for n, (bound, name) in enumerate(zip(bounds, BUCKET_COLUMNS), 1)
    )
    return request_log.agg(
        *counts, sum_or_zero(latency).alias("total_seconds")
    ).selectExpr(
        f"stack({len(bounds)}, {buckets}) AS (bucket_no, upper_bound, cumulative_count)",
        f"{TOTAL_COLUMN} AS total_count",
        "total_seconds",
    )


def latency_percentiles(request_log: DataFrame) -> DataFrame:
    """Return each endpoint's exact count and maximum latency, and percentiles from a bounded-size sketch."""
    percentiles = F.percentile_approx(
        "latency_seconds", list(DASHBOARD_QUANTILES.values()), LATENCY_SKETCH_ACCURACY
    )
    return (
        request_log.dropna(subset="latency_seconds")
        .fillna({"endpoint": UNKNOWN_ENDPOINT})
        .groupBy("endpoint")
        .agg(
            F.count("*").alias("n"),
            *(percentiles[i].alias(name) for i, name in enumerate(DASHBOARD_QUANTILES)),
            F.max("latency_seconds").alias("max_seconds"),
        )
    )


def rate_report(
    time_col: str, key_types: dict[str, str], count_col: str
) -> WindowedReport:
    """Build a report of row counts and rows per second over the trailing minute.

    `key_types` maps the grouping columns to their data types.
    """
    rate_col = f"{count_col}_per_second"
    key_fields = [f"{name} {dtype}" for name, dtype in key_types.items()]
    return WindowedReport(
        WINDOW_END,
        list(key_types),
        lambda df: aggregate_sliding_windows(
            df, time_col, list(key_types), {count_col: F.count("*")}
        ),
        lambda windows: windows.withColumn(rate_col, F.col(count_col) / WINDOW_SECONDS),
        ", ".join(
            [
                "window_end timestamp_ntz",
                *key_fields,
                f"{count_col} bigint",
                f"{rate_col} double",
            ]
        ),
    )


def latency_report() -> WindowedReport:
    """Build a report of latency quantiles over the trailing minute, interpolated from histogram buckets."""

    def interpolate(windows: DataFrame) -> DataFrame:
        quantiles = [
            bucket_quantile(fraction).alias(name)
            for name, fraction in DASHBOARD_QUANTILES.items()
        ]
        request_count = F.col(TOTAL_COLUMN)
        return windows.filter(request_count > 0).select(
            WINDOW_END, request_count.alias("requests"), *quantiles
        )

    schema = (
        "window_end timestamp_ntz, requests bigint, p50 double, p95 double, p99 double"
    )
    buckets = bucket_counts(F.col("latency_seconds"))
    return WindowedReport(
        WINDOW_END,
        [],
        lambda df: aggregate_sliding_windows(df, "ts", [], buckets),
        interpolate,
        schema,
    )


def in_progress_report() -> WindowedReport:
    """Build a report of in-progress requests per endpoint, sampled every five seconds."""
    schema = "reading_time timestamp_ntz, endpoint string, in_progress bigint"
    return WindowedReport(
        "reading_time", ["endpoint"], calls_in_progress, lambda df: df, schema
    )


def calls_in_progress(request_log: DataFrame) -> DataFrame:
    """Count each request at every sample time in its [start, end) interval, with microsecond precision.

    Requests without a positive, finite latency are excluded. Requests that span the same sample times are
    pre-aggregated before being exploded to one row per sample.
    """
    latency = F.col("latency_seconds")
    step = F.expr(f"INTERVAL {SLIDE}")
    microsecond = F.expr("INTERVAL 1 MICROSECOND")
    end_time = F.col("ts") + F.floor(latency * 1e6 + 0.5) * microsecond
    first_sample_time = F.window(F.col("ts") - microsecond, SLIDE)["end"]
    valid_requests = request_log.filter((latency > 0) & (latency < float("inf")))
    spans = valid_requests.select(
        "endpoint", first_sample_time.alias("first"), end_time.alias("end")
    )
    n_samples = F.ceil(
        seconds_between(F.col("first"), F.col("end")) / SLIDE_SECONDS
    ).alias("readings")
    grouped = (
        spans.filter("first < end")
        .fillna({"endpoint": UNKNOWN_ENDPOINT})
        .groupBy("endpoint", "first", n_samples)
    )
    sample_times = F.sequence(
        "first", F.col("first") + (F.col("readings") - 1) * step, step
    )
    exploded = grouped.count().select(
        F.explode(sample_times).alias("reading_time"), "endpoint", "count"
    )
    return sum_by_keys(
        exploded.withColumnRenamed("count", "in_progress"), "reading_time", "endpoint"
    )


def start_totals(
    totals: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Write a streaming aggregation to the `totals` table in `output_dir` in complete mode. Spark manages the state."""

    def overwrite_totals(batch_df: DataFrame, _: str) -> None:
        # Materialize first so the existing table stays readable while the new totals are computed.
        with cached(batch_df):
            replace_table(
                coalesce_for_write(batch_df, batch_df.count()), output_dir, _TOTALS
            )

    return start_stream(
        totals, overwrite_totals, output_dir, interval, output_mode="complete"
    )


def status_counts_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    width: int = SERVED_WIDTH,
) -> DataFrame:
    """Maintain running counts of valid and invalid messages."""
    messages = stream_table(spark, tables_dir, "inference_requests")
    return _run_totals(status_counts(messages, width), output_dir, interval)


def latency_histogram_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a running latency histogram of all requests."""
    return _run_totals(
        latency_histogram(stream_table(spark, tables_dir, "request_log")),
        output_dir,
        interval,
    )


def latency_percentiles_approx(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running latency percentiles per endpoint, at a finer resolution than the histogram buckets.

    Endpoints are free text and may have high cardinality, so each micro-batch rewrites only the partitions
    that contain an updated endpoint.
    """
    percentiles = latency_percentiles(stream_table(spark, tables_dir, "request_log"))

    def keep_latest(df: DataFrame) -> DataFrame:
        return df.groupBy("endpoint").agg(
            *(F.max_by(name, "n").alias(name) for name in df.columns[1:])
        )

    output_dir = output_dir or create_scratch_dir(spark, "totals")
    store = AggregateStateStore(
        spark,
        f"{output_dir}/percentiles",
        F.pmod(F.hash("endpoint"), _ENDPOINT_PARTITIONS),
        keep_latest,
    )
    start_stream(
        percentiles, store.add, output_dir, interval, output_mode="update"
    ).awaitTermination()
    return store.read(percentiles.schema)


def status_rate_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    width: int = SERVED_WIDTH,
) -> DataFrame:
    """Compute valid and invalid messages per second over a one-minute window that slides every five seconds."""
    messages = decode(
        stream_table(spark, tables_dir, "inference_requests"), width
    ).select("msg_time", status())
    return _run_windows(
        rate_report("msg_time", {"status": "string"}, "messages"),
        messages,
        output_dir,
        interval,
    )


def request_rate_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute requests per second by endpoint and response code over the trailing minute. Timeouts use code 0."""
    key_types = {"endpoint": "string", "http_response_code": "int"}
    requests = stream_table(spark, tables_dir, "request_log").select("ts", *key_types)
    filled_requests = requests.fillna(
        {"endpoint": UNKNOWN_ENDPOINT, "http_response_code": NO_RESPONSE_CODE}
    )
    return _run_windows(
        rate_report("ts", key_types, "requests"), filled_requests, output_dir, interval
    )


def latency_quantiles_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute median and tail latencies over a one-minute window that slides every five seconds."""
    latencies = stream_table(spark, tables_dir, "request_log").select(
        "ts", "latency_seconds"
    )
    return _run_windows(latency_report(), latencies, output_dir, interval)


def requests_in_progress_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count in-progress requests per endpoint at five-second intervals to reveal queueing."""
    requests = stream_table(spark, tables_dir, "request_log").select(
        "ts", "endpoint", "latency_seconds"
    )
    return _run_windows(in_progress_report(), requests, output_dir, interval)


def _run_totals(
    totals: DataFrame, output_dir: str | None, interval: str | None
) -> DataFrame:
    spark = totals.sparkSession
    output_dir = output_dir or create_scratch_dir(spark, "totals")
    start_totals(totals, output_dir, interval).awaitTermination()
    return spark.read.schema(totals.schema).parquet(table_path(output_dir, _TOTALS))


def _run_windows(
    report: WindowedReport,
    stream: DataFrame,
    output_dir: str | None,
    interval: str | None,
) -> DataFrame:
    output_dir = output_dir or create_scratch_dir(stream.sparkSession, "windows")
    report.start(stream, output_dir, interval).awaitTermination()
    return report.read(stream.sparkSession, output_dir)
