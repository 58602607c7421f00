"""Input size estimation for small-input optimizations and partition sizing.

Broadcasting a table, ranking a group in one task and holding its distinct values in memory are
the fastest plans for a few megabytes but fail at terabyte scale. Operators check `is_small` first and
otherwise fall back to their distributed plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SMALL_INPUT_SETTING = "spark.parcelmood.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 16 * 2**20

_MIN_TASK_BYTES = 128 * 2**10
_TARGET_TASK_BYTES = 32 * 2**20
_MIN_ROWS_PER_FILE = 50_000


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources that `df` reads. A source of unknown size is treated as very large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated input size of `df` is below the session's small-input threshold."""
    threshold = df.sparkSession.conf.get(
        SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)
    )
    return estimate_input_bytes(df) < int(threshold)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` before expensive per-row work if its scan has too few tasks to use the available cores.

    A small file is often a single row group, read by a single task. Large inputs, inputs with enough files and
    streaming DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df
    input_bytes = estimate_input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, input_bytes // _MIN_TASK_BYTES)
    needs_repartition = (
        num_tasks > 1
        and input_bytes < cores * _TARGET_TASK_BYTES
        and len(df.inputFiles()) < num_tasks
    )
    return df.repartition(num_tasks) if needs_repartition else df


def coalesce_for_write(cached_df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a cached DataFrame based on its row count to avoid writing many small files."""
    return cached_df.coalesce(1 + row_count // _MIN_ROWS_PER_FILE)
