"""Load-test reports built from the scoring service's request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmood.functions.latency import (
    BUCKET_COLUMNS,
    TOTAL_COLUMN,
    bucket_counts,
    bucket_quantile,
)
from parcelmood.functions.times import SECONDS_PER_HOUR, epoch_seconds, seconds_between
from parcelmood.operators.quantiles import quantiles
from parcelmood.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from parcelmood.scratch import checkpoint, create_scratch_dir
from parcelmood.sources.csv_files import write_csv
from parcelmood.sources.tables import read_table

TOTAL_ENDPOINT = "Aggregated"
UNKNOWN_ENDPOINT = "unknown"
MS_PER_SECOND = 1000
RATE_WINDOW_SECONDS = 10

# Percentiles included in each report, keyed by output column.
SUMMARY_PERCENTILES = {
    "p50_ms": 0.5,
    "p66_ms": 0.66,
    "p75_ms": 0.75,
    "p80_ms": 0.8,
    "p90_ms": 0.9,
    "p95_ms": 0.95,
    "p98_ms": 0.98,
    "p99_ms": 0.99,
    "p999_ms": 0.999,
    "p9999_ms": 0.9999,
    "p100_ms": 1.0,
}
HISTORY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def summarize_log(log: DataFrame) -> DataFrame:
    """Compute counts, rates, mean content size and latency statistics per endpoint and overall.

    Rates are averaged over the log's full time span. Percentiles are exact.
    """
    keys = ["is_total", "endpoint"]
    requests = log.fillna({"endpoint": UNKNOWN_ENDPOINT}).withColumns(
        {"is_total": F.lit(False), "ms": F.col("latency_seconds") * MS_PER_SECOND}
    )
    total_keys = {"is_total": F.lit(True), "endpoint": F.lit(TOTAL_ENDPOINT)}
    counts = [F.count("*").alias("requests"), _failure_count().alias("failures")]
    statistics = {
        "mean_content_size": F.avg("content_size"),
        "mean_ms": F.avg("ms"),
        "min_ms": F.min("ms"),
        "max_ms": F.max("ms"),
    }
    agg_exprs = [
        *counts,
        *(statistic.alias(name) for name, statistic in statistics.items()),
    ]
    summary = (
        requests.groupBy(*keys)
        .agg(*agg_exprs)
        .unionByName(requests.agg(*agg_exprs).withColumns(total_keys))
    )
    percentiles = quantiles(
        requests.unionByName(requests.withColumns(total_keys)),
        "ms",
        SUMMARY_PERCENTILES,
        keys,
    )
    duration_seconds = log.agg(seconds_between(F.min("ts"), F.max("ts"))).scalar()
    return summary.join(percentiles, keys, "left").select(
        *keys,
        "requests",
        "failures",
        *(
            F.try_divide(name, duration_seconds).alias(f"{name}_per_second")
            for name in ("requests", "failures")
        ),
        *statistics,
        *SUMMARY_PERCENTILES,
    )


def compute_log_history(log: DataFrame) -> DataFrame:
    """Compute 10-second rolling rates and cumulative statistics for each second that has a request.

    The log is pre-aggregated to one row per second before any sorting.
    Percentiles are interpolated from the cumulative latency histogram.
    """
    latency = F.col("latency_seconds")
    per_second_stats = log.groupBy(
        F.window("ts", "1 second")["start"].alias("second_start")
    ).agg(
        F.count("*").alias("requests"),
        _failure_count().alias("failures"),
        F.count("content_size").alias("sized"),
        F.sum(F.col("content_size").cast("double")).alias("bytes"),
        F.sum(latency).alias("waited"),
        F.min(latency).alias("fastest"),
        F.max(latency).alias("slowest"),
        *(count.alias(name) for name, count in bucket_counts(latency).items()),
    )
    sum_columns = ("requests", "failures", "sized", "bytes", "waited", *BUCKET_COLUMNS)
    running_aggs = {name: running_sum(name) for name in sum_columns}
    running_aggs |= {
        "fastest": running_min("fastest"),
        "slowest": running_max("slowest"),
    }
    return with_running_aggregates(
        _with_rolling_rates(per_second_stats), ["second_start"], running_aggs
    ).select(
        "second_start",
        "requests_per_second",
        "failures_per_second",
        F.col("requests").alias("total_requests"),
        F.col("failures").alias("total_failures"),
        F.try_divide("bytes", "sized").alias("mean_content_size"),
        (F.try_divide("waited", TOTAL_COLUMN) * MS_PER_SECOND).alias("mean_ms"),
        (F.col("fastest") * MS_PER_SECOND).alias("min_ms"),
        (F.col("slowest") * MS_PER_SECOND).alias("max_ms"),
        *(
            (bucket_quantile(q) * MS_PER_SECOND).alias(name)
            for name, q in HISTORY_PERCENTILES.items()
        ),
    )


def load_test_summary(
    spark: SparkSession, tables_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Summarize the request log and write the result to `load_test_summary.csv` in `report_dir`."""
    summary = summarize_log(read_table(spark, tables_dir, "request_log"))
    return _write_report(
        summary, report_dir, "load_test_summary", "is_total", "endpoint"
    )


def load_test_history(
    spark: SparkSession, tables_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Compute the per-second request history and write it to `load_test_history.csv` in `report_dir`."""
    history = compute_log_history(read_table(spark, tables_dir, "request_log"))
    return _write_report(history, report_dir, "load_test_history", "second_start")


def _failure_count() -> Column:
    return F.count_if(F.col("status") == "error")


def _with_rolling_rates(per_second_stats: DataFrame) -> DataFrame:
    """Add rolling request and failure rates using a window partitioned by hour.

    The last seconds of each hour are duplicated into the next partition so windows can span the boundary.
    """
    second = F.col("_second")
    row_hour, end_hour = (
        F.floor((second + offset) / SECONDS_PER_HOUR)
        for offset in (0, RATE_WINDOW_SECONDS - 1)
    )
    window = (
        Window.partitionBy("_hour")
        .orderBy(second)
        .rangeBetween(1 - RATE_WINDOW_SECONDS, 0)
    )
    rates = {
        f"{name}_per_second": F.sum(name).over(window) / RATE_WINDOW_SECONDS
        for name in ("requests", "failures")
    }
    return (
        per_second_stats.withColumn("_second", epoch_seconds(F.col("second_start")))
        .withColumn("_hour", F.explode(F.sequence(row_hour, end_hour)))
        .withColumns(rates)
        .filter(F.col("_hour") == row_hour)
        .drop("_second", "_hour")
    )


def _write_report(
    report: DataFrame, report_dir: str | None, name: str, *order_by: str
) -> DataFrame:
    checkpointed = checkpoint(report)
    write_csv(
        checkpointed.orderBy(*order_by),
        report_dir or create_scratch_dir(report.sparkSession, "report"),
        name,
    )
    return checkpointed
