"""File listing and small metadata file I/O on any file system that Spark can read.

These helpers are not used to read or write table data.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
_WRITE_IN_PROGRESS = "_temporary"


@dataclass(frozen=True, order=True)
class FileInfo:
    """Metadata of a file or directory at the time it was listed."""

    path: str
    size: int
    modified: int
    is_folder: bool = False

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_entries(spark: SparkSession, folder: str, pattern: str) -> list[FileInfo]:
    """List entries under `folder` that match a glob, sorted by path. A missing folder gives an empty list."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(_to_file_info(status) for status in fs.globStatus(hadoop_path) or [])


def iter_data_files(spark: SparkSession, path: str) -> Iterator[FileInfo]:
    """Recursively yield non-hidden files at or under `path`, skipping directories with a write in progress."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = sorted(_to_file_info(status) for status in fs.listStatus(hadoop_path))
    if any(entry.name == _WRITE_IN_PROGRESS for entry in entries):
        return
    for entry in entries:
        if not is_hidden(entry):
            yield from (
                iter_data_files(spark, entry.path) if entry.is_folder else [entry]
            )


def is_hidden(entry: FileInfo) -> bool:
    return entry.name.startswith(("_", "."))


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read an entire file, or only its first `limit` bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Read a Parquet file's Spark schema from its footer without triggering a job."""
    jvm = spark._jvm
    metadata_filter = getattr(
        jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(),
        resolve_hadoop_path(spark, path)[1],
        metadata_filter,
    )
    converter = getattr(
        jvm,
        "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter",
    )
    schema = converter(spark._jsparkSession.sessionState().conf()).convert(
        footer.getFileMetaData().getSchema()
    )
    return StructType.fromJson(json.loads(schema.asNullable().json()))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content).encode())


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Create a new JSON file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}"
    write_json(spark, temp_path, content)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"Could not publish {path}")


def _to_file_info(status: Any) -> FileInfo:
    return FileInfo(
        status.getPath().toString(),
        status.getLen(),
        status.getModificationTime(),
        status.isDirectory(),
    )
