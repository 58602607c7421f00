"""Daily batch job that builds and writes the dataset from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmood.operators.quality import enforce_checks
from parcelmood.plans.assembly import (
    stage_transactions_and_reviews,
    store_initial_batch,
)
from parcelmood.plans.gates import check_staging
from parcelmood.plans.increments import load_inbox
from parcelmood.plans.orders import SkewDetectors
from parcelmood.plans.reviews import DEFAULT_STOP_LISTS, StopLists
from parcelmood.sources.lake import Lake
from parcelmood.sources.schemas import RAW_SCHEMAS
from parcelmood.sources.tables import require_inputs

# No feature depends on the category translation table.
REQUIRED_TABLES = tuple(name for name in RAW_SCHEMAS if name != "category_translation")


def run_daily_build(
    spark: SparkSession,
    lake_root: str,
    raw_dir: str | None = None,
    stop_lists: StopLists = DEFAULT_STOP_LISTS,
) -> DataFrame:
    """Stage, validate and assemble the dataset, load pending incremental batches, and return the dataset.

    A missing raw table raises `FileNotFoundError` before processing starts. A failed quality gate raises
    `QualityError` and leaves the dataset and the inbox unchanged. Every step is idempotent, so rerun
    the job to recover from an interruption.
    """
    lake = Lake(spark, lake_root, raw_dir)
    require_inputs(spark, lake.raw_dir, REQUIRED_TABLES)
    skew_detectors = SkewDetectors.for_one_build()
    staged_tables = stage_transactions_and_reviews(lake, stop_lists, skew_detectors)
    enforce_checks(check_staging(*staged_tables, warn_of_gaps=True))
    store_initial_batch(lake, *staged_tables, skew_detectors)
    load_inbox(lake)
    return lake.dataset.read()
