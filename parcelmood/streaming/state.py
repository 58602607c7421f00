"""Streaming aggregates kept in a table instead of Spark's state store, so only affected partitions are processed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelmood.scratch import cached
from parcelmood.sizing import coalesce_for_write
from parcelmood.sources.batches import parse_batch_number
from parcelmood.sources.versions import (
    SLOT,
    Version,
    list_committed_versions,
    next_version,
)

PART = "part"


@dataclass(frozen=True)
class AggregateStateStore:
    """A state table at `path`, partitioned by the integer expression `part`.

    `merge` reduces existing and new rows to one row per key. Each micro-batch reads the previous version of
    each affected partition and writes the next one. Its cost does not grow with the number of earlier batches,
    and replaying it after a restart is idempotent.
    """

    spark: SparkSession
    path: str
    part: Column
    merge: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, batch_id: str) -> DataFrame:
        """Merge a micro-batch into the state and return all rows of the affected partitions."""
        batch_no = parse_batch_number(batch_id)
        with cached(rows):
            row_counts = dict(
                rows.select(self.part.alias(PART)).groupBy(PART).count().collect()
            )
            previous = {part: self._last_before(part, batch_no) for part in row_counts}
            versions = {
                part: next_version(self._folder(part), prev, batch_no)
                for part, prev in previous.items()
            }
            if any(previous.values()):
                merged = self.merge(
                    rows.unionByName(
                        self._read(rows.schema, *filter(None, previous.values()))
                    )
                )
            else:
                merged = coalesce_for_write(rows, sum(row_counts.values()))
            slot = self.part.isin(
                [part for part, version in versions.items() if version.slot]
            ).cast("int")
            replace_partitions(merged, {PART: self.part, SLOT: slot}, self.path)
        for version in versions.values():
            version.finish(self.spark)
        return self._read(rows.schema, *versions.values())

    def read(self, schema: StructType) -> DataFrame:
        latest = {
            version.folder: version
            for version in list_committed_versions(self.spark, self.path, f"{PART}=*")
        }
        return self._read(schema, *latest.values())

    def _last_before(self, part: int, batch_no: int) -> Version | None:
        versions = list_committed_versions(self.spark, self.path, f"{PART}={part}")
        return max(
            (version for version in versions if version.number < batch_no), default=None
        )

    def _read(self, schema: StructType, *versions: Version) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

    def _folder(self, part: int) -> str:
        return f"{self.path}/{PART}={part}"


def replace_partitions(
    rows: DataFrame, partitions: dict[str, Column], path: str
) -> None:
    """Replace only the table partitions present in `rows`, using dynamic partition overwrite."""
    writer = (
        rows.withColumns(partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(*partitions).parquet(path)
