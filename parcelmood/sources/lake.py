"""The directory layout of the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.scratch import create_scratch_dir
from parcelmood.sizing import is_small
from parcelmood.sources.csv_files import write_csv
from parcelmood.sources.dataset import KEY, Dataset
from parcelmood.sources.inbox import Inbox
from parcelmood.sources.tables import read_table, replace_table

PREVIEW_ROWS = 50


class Lake:
    """Data lake layers under one root, on any file system that Spark can write to.

    If `root` is omitted, the lake uses a scratch directory that lasts for the application's lifetime.
    Set `raw_dir` to use raw tables stored elsewhere.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, raw_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root or create_scratch_dir(spark, "lake")
        self.raw_dir = raw_dir or f"{self.root}/raw"
        self.staging_dir = f"{self.root}/staging"
        self.preview_dir = f"{self.root}/preview"
        self.runs_dir = f"{self.root}/runs"
        self.predictions_dir = f"{self.root}/predictions"
        self.dataset = Dataset(spark, f"{self.root}/dataset")
        self.inbox = Inbox(spark, f"{self.root}/inbox")

    def stage(self, df: DataFrame, name: str, from_cache: bool = False) -> DataFrame:
        """Overwrite a staging table and the CSV preview of its first rows, and return the stored rows.

        Set `from_cache` if `df` is a row-wise transformation of a cached DataFrame, to avoid rereading its keys.
        """
        stored_df = replace_table(df, self.staging_dir, name)
        write_csv(
            _get_preview_rows(stored_df, df if from_cache else stored_df),
            self.preview_dir,
            name,
        )
        return stored_df

    def staged(self, name: str) -> DataFrame:
        return read_table(self.spark, self.staging_dir, name)


def _get_preview_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    if not is_small(df):
        # Find the cutoff from the key column alone, so predicate pushdown can skip nearly all Parquet row groups.
        max_key = (
            keys_df.select(KEY)
            .orderBy(KEY)
            .limit(PREVIEW_ROWS)
            .agg(F.max(KEY))
            .first()[0]
        )
        df = df.filter((F.col(KEY) <= max_key) | F.col(KEY).isNull())
    return df.orderBy(KEY).limit(PREVIEW_ROWS)
