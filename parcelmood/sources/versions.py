"""Crash-safe overwrites that always leave a complete version to read.

Each directory has two slots. A new version overwrites the inactive slot and is committed by writing
a marker file, so at most two versions are stored at any time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from parcelmood.sources import files

SLOT = "slot"

_MARKER = "_version-"


@dataclass(frozen=True, order=True)
class Version:
    """A numbered version of `folder` and its commit time."""

    number: int
    folder: str
    slot: int
    finished_at: int = 0

    @property
    def path(self) -> str:
        return f"{self.folder}/{SLOT}={self.slot}"

    def finish(self, spark: SparkSession) -> None:
        """Commit the version by writing its marker. Its slot must have been fully overwritten first."""
        files.write_bytes(spark, f"{self.path}/{_MARKER}{self.number}", b"")


def list_committed_versions(
    spark: SparkSession, root: str, pattern: str
) -> list[Version]:
    """List the committed versions of all directories under `root` that match a glob, oldest first."""
    versions = []
    for marker in files.glob_entries(spark, root, f"{pattern}/{SLOT}=*/{_MARKER}*"):
        folder, slot_dir, marker_name = marker.path.rsplit("/", 2)
        versions.append(
            Version(
                int(marker_name.removeprefix(_MARKER)),
                folder,
                int(slot_dir[-1]),
                marker.modified,
            )
        )
    return sorted(versions)


def next_version(
    folder: str, current: Version | None, number: int | None = None
) -> Version:
    """Return the version to write after `current`, in the inactive slot. `number` defaults to the next in sequence."""
    previous = current or Version(0, folder, slot=1)
    return Version(
        previous.number + 1 if number is None else number, folder, 1 - previous.slot
    )
