"""The landing directory for deliveries awaiting ingestion."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parcelmood.operators.frames import create_local_frame
from parcelmood.sources import files
from parcelmood.sources.files import FileInfo
from parcelmood.sources.tables import replace_table
from parcelmood.sources.versions import Version, list_committed_versions, next_version

CSV = ".csv"
PARQUET = ".parquet"
# Matches all entries except hidden ones and `done`, where operators archive files.
DELIVERY_PATTERN = "{[!_.d]*,d,d[!o]*,do,do[!n]*,don,don[!e]*,done?*}"

_RECEIPTS = "_receipts"
_RECEIPT_SCHEMA = "path string, size bigint, modified bigint"


@dataclass(frozen=True)
class Delivery:
    """The pending files of one inbox entry: either a single file or a directory of part files."""

    name: str
    files: tuple[FileInfo, ...]

    def of_format(self, suffix: str) -> list[FileInfo]:
        return [file for file in self.files if file.name.endswith(suffix)]


@dataclass(frozen=True)
class Inbox:
    """A landing directory at `path` that tracks which deliveries have been processed.

    Files are owned by their producers and never moved; a manifest in `_receipts` records the processed
    ones. A file redelivered with a different size or modification time becomes pending again. Files that
    operators archive in `done` are ignored.
    """

    spark: SparkSession
    path: str

    def pending(self) -> list[Delivery]:
        """Return the deliveries with unprocessed CSV or Parquet files, sorted by name."""
        processed = self._done()
        unprocessed = (
            (name, tuple(file for file in data_files if file not in processed))
            for name, data_files in self._entries()
        )
        return [
            Delivery(name, data_files) for name, data_files in unprocessed if data_files
        ]

    def mark_done(self, deliveries: Iterable[Delivery]) -> None:
        """Mark deliveries as processed. Files no longer in the inbox are pruned to keep the manifest bounded."""
        processed = self._done().union(*(delivery.files for delivery in deliveries))
        manifest_rows = [
            (file.path, file.size, file.modified)
            for _, data_files in self._entries()
            for file in data_files
            if file in processed
        ]
        version = next_version(f"{self.path}/{_RECEIPTS}", self._receipts())
        create_local_frame(self.spark, manifest_rows, _RECEIPT_SCHEMA).coalesce(
            1
        ).write.mode("overwrite").json(version.path)
        version.finish(self.spark)

    def put(self, df: DataFrame, name: str) -> DataFrame:
        """Write feature rows to the inbox as Parquet, and return the stored rows."""
        return replace_table(df, self.path, name)

    def _entries(self) -> Iterator[tuple[str, list[FileInfo]]]:
        for entry in files.glob_entries(self.spark, self.path, DELIVERY_PATTERN):
            data_files = (
                files.iter_data_files(self.spark, entry.path)
                if entry.is_folder
                else [entry]
            )
            yield entry.name, [
                file for file in data_files if file.name.endswith((CSV, PARQUET))
            ]

    def _receipts(self) -> Version | None:
        return max(
            list_committed_versions(self.spark, self.path, _RECEIPTS), default=None
        )

    def _done(self) -> set[FileInfo]:
        manifest = self._receipts()
        rows = (
            self.spark.read.schema(_RECEIPT_SCHEMA).json(manifest.path).collect()
            if manifest
            else []
        )
        return {FileInfo(*row) for row in rows}
