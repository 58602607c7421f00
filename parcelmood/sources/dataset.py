"""The stored training dataset: an initial batch, incremental batches and an index of their order IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.functions.literals import quoted
from parcelmood.operators.frames import cast_columns, nan_to_null
from parcelmood.operators.joins import lookup_join, prefilter_index
from parcelmood.scratch import cached
from parcelmood.sizing import coalesce_for_write
from parcelmood.sources import files
from parcelmood.sources.batches import BATCH_ID, BatchTable
from parcelmood.sources.schemas import get_column_types
from parcelmood.sources.tables import table_path

KEY = "order_id"
DELIVERY = "batch_no"
ROUTE = "route"
INITIAL_BATCH = "initial"


def origin() -> Column:
    """Return a column that labels each row `initial` or `increment` according to its batch."""
    return (
        F.when(F.col(BATCH_ID) == INITIAL_BATCH, "initial")
        .otherwise("increment")
        .alias("origin")
    )


class KeyIndex:
    """An index of loaded order IDs, each with its source delivery number if known.

    Segments are added or replaced atomically, so an interrupted update leaves the previous index usable.
    A missing index is treated as empty; an unreadable one fails the job.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.segments = BatchTable(spark, path)

    def read(self) -> DataFrame:
        return self.segments.read(f"{KEY} string, {DELIVERY} int")

    def write(self, df: DataFrame, segment_id: str) -> None:
        """Write the order IDs in `df` as one segment. They must not appear in any other segment."""
        delivery_number = F.col(DELIVERY) if DELIVERY in df.columns else F.lit(None)
        keys_df = df.groupBy(F.col(KEY).cast("string").alias(KEY)).agg(
            F.min(delivery_number.cast("int")).alias(DELIVERY)
        )
        self.segments.write(keys_df, segment_id)

    def merge(self, df: DataFrame) -> None:
        """Insert the order IDs in `df` that are not yet indexed."""
        self.write(self.unknown_rows(df), self.segments.next_id("merge"))

    def unknown_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose order ID is not in the index, including duplicates."""
        return lookup_join(
            df, prefilter_index(self.read().select(KEY), df, KEY), KEY, "left_anti"
        )


class Dataset:
    """Batches of order-level features. An order belongs to the initial batch, or else to its first incremental batch.

    Rows count as stored once their batch is committed. The index segment is written afterwards, and
    the next load backfills it if the job fails between the two steps.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.batches = BatchTable(spark, path)
        self._index = KeyIndex(spark, f"{path}/_key_index")

    def read(self) -> DataFrame:
        """Read all batches as one table, filling columns missing from a batch with null."""
        df = nan_to_null(self.batches.read())
        if (
            INITIAL_BATCH not in self._unindexed()
            or not self._index.segments.batch_ids()
        ):
            return df
        # A rebuild was interrupted before it removed the superseded rows, so filter them out on read.
        initial_df = df.filter(F.col(BATCH_ID) == INITIAL_BATCH)
        return initial_df.unionByName(
            _exclude_existing_orders(
                df.filter(F.col(BATCH_ID) != INITIAL_BATCH), initial_df
            )
        )

    def index(self) -> KeyIndex:
        """Rebuild any missing or stale segments and return the key index."""
        for batch_id in sorted(
            self._unindexed(), key=lambda name: name == INITIAL_BATCH
        ):
            self._settle(self.batches.read(batch_ids=[batch_id]), batch_id)
        return self._index

    def write_batch(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Write and index one batch as is, and return the stored rows."""
        stored_df = self.batches.write(df.drop(BATCH_ID), batch_id)
        self._settle(stored_df, batch_id)
        return stored_df

    def replace_initial(self, df: DataFrame) -> DataFrame:
        """Overwrite the initial batch with `df` and remove its orders from the incremental batches."""
        if set(self.batches.batch_ids()) - {INITIAL_BATCH}:
            self.index()
            df = self.with_stored_types(df)
        return self.write_batch(df, INITIAL_BATCH)

    def append_new_orders(self, df: DataFrame) -> int:
        """Store the rows of unknown orders as one new batch, if there are any, and count them."""
        return self.append(self.index().unknown_rows(df), self.batches.next_id("load"))

    def append(self, df: DataFrame, batch_id: str) -> int:
        """Write `df` with the dataset's column types, unless it is empty, and return the row count."""
        with cached(self.with_stored_types(df)) as batch_df:
            row_count = batch_df.count()
            if row_count:
                self.write_batch(coalesce_for_write(batch_df, row_count), batch_id)
        return row_count

    def with_stored_types(self, df: DataFrame) -> DataFrame:
        """Cast columns already in the dataset to their stored types, keeping batch schemas compatible."""
        return cast_columns(df, get_column_types(self.batches.schema()))

    def _unindexed(self) -> list[str]:
        indexed_at = self._index.segments.finish_times()
        return [
            batch_id
            for batch_id, ts in self.batches.finish_times().items()
            if indexed_at.get(batch_id, -1) < ts
        ]

    def _settle(self, stored_df: DataFrame, batch_id: str) -> None:
        if batch_id == INITIAL_BATCH:
            self._retire_superseded(stored_df)
        self._index.write(stored_df, batch_id)

    def _retire_superseded(self, initial_df: DataFrame) -> None:
        """Remove the initial batch's orders from incremental batches, using the index to find those to rewrite."""
        if set(self._index.segments.batch_ids()) <= {INITIAL_BATCH}:
            return
        incremental_keys = self._index.read().filter(F.col(BATCH_ID) != INITIAL_BATCH)
        for (batch_id,) in (
            incremental_keys.join(initial_df.select(KEY).distinct(), KEY)
            .select(BATCH_ID)
            .distinct()
            .collect()
        ):
            self.write_batch(
                _exclude_existing_orders(
                    self.batches.read(batch_ids=[batch_id]), initial_df
                ),
                batch_id,
            )


def read_feature_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read features from a stored dataset or plain Parquet files. Raise `FileNotFoundError` if there is no data."""
    if files.glob_entries(spark, path, f"{BATCH_ID}=*"):
        return Dataset(spark, path).read()
    if not files.exists(spark, path) or not any(files.iter_data_files(spark, path)):
        raise FileNotFoundError(f"{path} holds no data")
    return nan_to_null(spark.read.option("mergeSchema", True).parquet(path))


def read_processed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the precomputed features that an upstream system delivers alongside the raw tables."""
    return read_feature_rows(spark, table_path(tables_dir, "processed_orders"))


def _exclude_existing_orders(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return lookup_join(
        df, existing_df.select(KEY).distinct(), KEY, "left_anti"
    ).selectExpr(*map(quoted, df.columns))
