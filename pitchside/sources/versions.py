"""Atomic, versioned commits for Parquet data.

A run writes only to new, uniquely named directories, then commits a small manifest that lists the directories in the
new version. Readers follow the latest manifest, so the output of an interrupted run is never visible, and a DataFrame
keeps reading the version it was created from. Directories that the latest manifest does not reference may be deleted.
"""

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import SparkSession

from pitchside.sources.storage import (
    escape_glob,
    glob_paths,
    qualify_path,
    read_text_file,
    write_text_file_atomic,
)


@dataclass(frozen=True)
class Version:
    """Commit ``number`` in ``folder`` and its manifest, ``note``. Before the first commit, these are 0 and empty."""

    spark: SparkSession
    folder: str
    number: int = 0
    note: dict = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> Self:
        if not (
            manifest_path := max(
                glob_paths(spark, f"{escape_glob(folder)}/_commits/*.json"),
                default=None,
            )
        ):
            return cls(spark, folder)
        number = int(manifest_path.rpartition("/")[2].removesuffix(".json"))
        return cls(
            spark, folder, number, json.loads(read_text_file(spark, manifest_path))
        )

    def new_name(self) -> str:
        """Generate a directory name for the next version that cannot collide with an interrupted run's output."""
        return f"{self.number + 1:06d}-{uuid.uuid4().hex[:12]}"

    def unused(self, pattern: str, referenced_dirs: Iterable[str]) -> list[str]:
        """List unreferenced directories that match ``pattern``, excluding those of runs that may still commit."""
        matched_dirs = set(
            glob_paths(self.spark, f"{escape_glob(self.folder)}/{pattern}")
        )
        root = qualify_path(self.spark, self.folder)
        unreferenced_dirs = matched_dirs - {
            f"{root}/{path.removeprefix(self.folder).lstrip('/')}"
            for path in referenced_dirs
        }
        return sorted(
            path
            for path in unreferenced_dirs
            if int(path.rpartition("/version=")[2].partition("-")[0]) <= self.number
        )

    def commit(self, manifest: dict) -> Self:
        """Commit ``manifest`` as the next version. Raises ``FileExistsError`` if another run committed first."""
        write_text_file_atomic(
            self.spark,
            f"{self.folder}/_commits/{self.number + 1:010d}.json",
            json.dumps(manifest),
        )
        return replace(self, number=self.number + 1, note=manifest)
