"""SparkSession configuration.

The library works with any session and does not modify its settings. `build_session` applies tuned defaults.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow adaptive query execution to resize the partitions of cached joins too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Jobs repeat similar plans, and the default codegen cache evicts their compiled code too early.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes wide feature tables slow to plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # At around 60 columns, whole-stage codegen emits a single method too large for the JVM to JIT-compile,
    # which runs several times slower. These limits make Spark generate many small methods instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "48",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to `spark-submit` is used."""
    builder = SparkSession.builder.appName("parcelmood").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
