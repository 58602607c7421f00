"""A Parquet table written in batches, with one partition directory per batch."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from parcelmood.operators.frames import create_local_frame, union_by_name
from parcelmood.parallel import map_jobs
from parcelmood.sources import files
from parcelmood.sources.versions import (
    SLOT,
    Version,
    list_committed_versions,
    next_version,
)

logger = logging.getLogger(__name__)

BATCH_ID = "batch_id"

_REPLACED = "_replaced"


@dataclass(frozen=True)
class BatchTable:
    """A table at `path` whose batches become visible only once committed.

    Overwriting a batch creates a new version under `_replaced`, which also takes effect only on commit.
    An interrupted job therefore leaves the table unchanged, and retrying a batch after a restart is
    idempotent. Concurrent writes to the same batch ID are not supported.
    """

    spark: SparkSession
    path: str

    def finish_times(self) -> dict[str, int]:
        """Return the latest commit time of each committed batch, ordered by batch ID."""
        replacements = self._replacements()
        return {
            batch_id: (
                replacements[batch_id].finished_at if batch_id in replacements else ts
            )
            for batch_id, ts in self._firsts().items()
        }

    def batch_ids(self) -> list[str]:
        return list(self._firsts())

    def has(self, batch_id: str) -> bool:
        return files.exists(
            self.spark, f"{self._folder(batch_id)}/{files.SUCCESS_MARKER}"
        )

    def next_id(self, prefix: str) -> str:
        """Return the ID that follows the last committed batch with this prefix."""
        numbers = [
            parse_batch_number(batch_id)
            for batch_id in self.batch_ids()
            if batch_id.startswith(f"{prefix}-")
        ]
        return format_batch_id(prefix, max(numbers, default=0) + 1)

    def write(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Write or overwrite one batch without affecting the others, and return the stored rows."""
        batch_dir, version = self._folder(batch_id), None
        if self.has(batch_id):
            version = next_version(
                f"{self.path}/{_REPLACED}/{BATCH_ID}={batch_id}",
                self._replacements().get(batch_id),
            )
            batch_dir = version.path
        writer = df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(batch_dir)
        if version is not None:
            version.finish(self.spark)
        return self.spark.read.schema(df.schema).parquet(batch_dir)

    def read(
        self, schema: str | None = None, batch_ids: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given batches (default: all committed) with their `batch_id`, matching columns by name.

        If there are no batches, return an empty DataFrame when `schema` is given, else raise `FileNotFoundError`.
        """
        if batch_ids is None:
            batch_ids = self.batch_ids()
            self._warn_of_unfinished(batch_ids)
        if schema is None and not batch_ids:
            raise FileNotFoundError(f"{self.path} holds no data")
        original_dirs, replacement_dirs = self._current_folders(batch_ids)
        data_schema = (
            self._merged_schema([*original_dirs, *replacement_dirs])
            if schema is None
            else StructType.fromDDL(schema)
        )
        read_schema = data_schema.add(BATCH_ID, StringType())
        dfs = [
            self.spark.read.schema(read_schema)
            .option("basePath", base_path)
            .parquet(*batch_dirs)
            for base_path, batch_dirs in (
                (self.path, original_dirs),
                (f"{self.path}/{_REPLACED}", replacement_dirs),
            )
            if batch_dirs
        ]
        return (
            union_by_name(dfs).drop(SLOT)
            if dfs
            else create_local_frame(self.spark, [], read_schema.toDDL())
        )

    def schema(self) -> StructType:
        """Return the merged schema of all batches, or an empty schema if there are none."""
        original_dirs, replacement_dirs = self._current_folders(self.batch_ids())
        return self._merged_schema([*original_dirs, *replacement_dirs])

    def _firsts(self) -> dict[str, int]:
        markers = files.glob_entries(
            self.spark, self.path, f"{BATCH_ID}=*/{files.SUCCESS_MARKER}"
        )
        return {_batch_id_from_path(marker.path): marker.modified for marker in markers}

    def _replacements(self) -> dict[str, Version]:
        versions = list_committed_versions(
            self.spark, f"{self.path}/{_REPLACED}", f"{BATCH_ID}=*"
        )
        return {_batch_id_from_path(version.folder): version for version in versions}

    def _current_folders(self, batch_ids: Sequence[str]) -> tuple[list[str], list[str]]:
        """Return the current directories of these batches, split into originals and replacements."""
        versions = self._replacements()
        original_dirs = [
            self._folder(batch_id) for batch_id in batch_ids if batch_id not in versions
        ]
        return original_dirs, [
            versions[batch_id].path for batch_id in batch_ids if batch_id in versions
        ]

    def _merged_schema(self, batch_dirs: Sequence[str]) -> StructType:
        """Merge schemas in batch ID order. Files in a batch share a schema, so one footer per batch is read."""

        def read_fields(batch_dir: str) -> list[StructField]:
            sample_files = islice(files.iter_data_files(self.spark, batch_dir), 1)
            return [
                field
                for file in sample_files
                for field in files.parquet_schema(self.spark, file.path)
            ]

        merged: dict[str, StructField] = {}
        for fields in map_jobs(
            self.spark, read_fields, sorted(batch_dirs, key=_batch_id_from_path)
        ):
            for field in fields:
                if (
                    merged.setdefault(field.name.lower(), field).dataType
                    != field.dataType
                ):
                    raise ValueError(
                        f"The batches of {self.path} disagree on the type of {field.name}"
                    )
        return StructType(list(merged.values()))

    def _warn_of_unfinished(self, committed_ids: Sequence[str]) -> None:
        all_ids = {
            _batch_id_from_path(entry.path)
            for entry in files.glob_entries(self.spark, self.path, f"{BATCH_ID}=*")
        }
        for batch_id in sorted(all_ids.difference(committed_ids)):
            logger.warning(
                "Batch %s of %s is left out: it has no %s",
                batch_id,
                self.path,
                files.SUCCESS_MARKER,
            )

    def _folder(self, batch_id: str) -> str:
        return f"{self.path}/{BATCH_ID}={batch_id}"


def format_batch_id(prefix: str, number: int) -> str:
    """Return a batch ID, zero-padded so that it sorts in numeric order."""
    return f"{prefix}-{number:09d}"


def parse_batch_number(batch_id: str) -> int:
    return int(batch_id.rsplit("-", 1)[1])


def _batch_id_from_path(path: str) -> str:
    return path.rpartition(f"/{BATCH_ID}=")[2].partition("/")[0]
