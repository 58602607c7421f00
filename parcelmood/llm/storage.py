"""Task-level file I/O in a shared folder, for formats that Spark does not support natively."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from parcelmood.sources import files


@dataclass(frozen=True)
class TaskFolder:
    """A shared folder accessed through the Arrow filesystem API."""

    uri: str

    def create(self, suffix: str) -> tuple[str, pa.NativeFile]:
        """Create the output file for the current task attempt and return its name and stream.

        Each attempt writes its own file. Readers get file names from a manifest table committed by Spark,
        so they never see orphaned output from failed or speculative attempts.
        """
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}{suffix}"
        file_system, path = FileSystem.from_uri(self.uri)
        return name, file_system.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=2**20
        )

    def open(self, name: str) -> pa.NativeFile:
        file_system, path = FileSystem.from_uri(self.uri)
        return file_system.open_input_file(f"{path}/{name}")


def resolve_task_folder(spark: SparkSession, folder: str) -> TaskFolder:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return TaskFolder(
        re.sub(
            r"^s3[an]:",
            "s3:",
            file_system.makeQualified(hadoop_path).toUri().toASCIIString(),
        )
    )


def create_task_folder(spark: SparkSession, folder: str) -> TaskFolder:
    """Create an output folder. If it exists and is not empty, raise FileExistsError without modifying it."""
    if files.glob_entries(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return resolve_task_folder(spark, folder)
