"""A versioned commit log in a shared folder, used for atomic updates to tables, rules and run records.

An entry is written to a hidden staging folder and published by renaming that folder to the next version. Like
Structured Streaming checkpoints, this requires a file system with atomic renames. Published entries are immutable.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from itertools import count
from typing import Any

from pyspark.sql import SparkSession

from scoremill.sources.folders import Folder

ENTRY_FILE = "_entry.json"
VERSION_GLOB = "v[0-9]*"


class ConcurrentChangeError(RuntimeError):
    """Another writer published first. No part of this change is visible, so it is safe to retry."""


def version_folder(version: int) -> str:
    """Return the folder name for a version, zero-padded so that names sort in numeric order."""
    return f"v{version:010d}"


def new_staging_folder() -> str:
    """Return a unique staging folder name. Spark's readers skip names with a leading underscore."""
    return f"_draft-{uuid.uuid4().hex}"


class Journal:
    """The commit log stored at a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its entry, or ``(0, {})`` if the journal is empty."""
        # Versions are contiguous, so an exponential search finds the latest without listing the folder.
        upper_bound = next(
            2**power
            for power in count()
            if not self.folder.exists(version_folder(2**power))
        )
        lower_bound = upper_bound // 2
        candidates = range(lower_bound + 1, upper_bound)
        version = lower_bound + bisect_left(
            candidates, True, key=lambda v: not self.folder.exists(version_folder(v))
        )
        return version, (
            json.loads(self.folder.read_text(f"{version_folder(version)}/{ENTRY_FILE}"))
            if version
            else {}
        )

    def publish(
        self, version: int, entry: dict[str, Any], staging_folder: str | None = None
    ) -> None:
        """Atomically publish ``entry`` and any files in ``staging_folder`` as the given version."""
        staging_folder = staging_folder or new_staging_folder()
        self.folder.write_text(f"{staging_folder}/{ENTRY_FILE}", json.dumps(entry))
        if not self.folder.rename_if_free(staging_folder, version_folder(version)):
            raise ConcurrentChangeError(
                f"version {version} of {self.folder.path} was published by another writer"
            )

    def update(self, **fields: Any) -> None:
        """Publish a new version that merges ``fields`` into the latest entry."""
        version, entry = self.latest()
        self.publish(version + 1, entry | fields)
