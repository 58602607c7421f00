"""Ingest the marketplace's CSV exports into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.operators.frames import union_by_name
from parcelmood.operators.profiling import profile_columns
from parcelmood.parallel import map_jobs
from parcelmood.sources.csv_files import read_csv
from parcelmood.sources.lake import Lake
from parcelmood.sources.schemas import RAW_SCHEMAS
from parcelmood.sources.tables import replace_table, require_inputs


def ingest_exports(spark: SparkSession, csv_dir: str, lake_root: str) -> DataFrame:
    """Overwrite the nine raw tables with the `<table>.csv` exports in `csv_dir`.

    Nothing is written if an export is missing. Returns one row per table and column with row, null
    and character counts, computed on the stored table for reconciliation with the source system.
    """
    require_inputs(spark, csv_dir, RAW_SCHEMAS, ".csv")
    lake = Lake(spark, lake_root)

    def ingest_table(name: str) -> DataFrame:
        export_df = read_csv(spark, f"{csv_dir}/{name}.csv", RAW_SCHEMAS[name])
        stored_df = replace_table(export_df, lake.raw_dir, name)
        return profile_columns(stored_df, count_characters=True).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_by_name(map_jobs(spark, ingest_table, RAW_SCHEMAS))
