"""A commit log for publishing a job's output atomically.

A job writes its files to a new path, then commits a small, numbered JSON record that references
them. Readers use the highest version, so a failed job leaves only unreferenced files, and nothing
is ever overwritten or deleted. Each folder supports only one writer at a time.
"""

import json
import uuid

from pyspark.sql import SparkSession

from ledgerloft.errors import NothingSavedError, WriteConflictError
from ledgerloft.sources.folders import Folder


class VersionLog:
    """The commit log of one folder, with versions numbered from 1. `kind` identifies the content type."""

    def __init__(self, spark: SparkSession, location: str, kind: str):
        self._records = Folder(spark, f"{location}/_versions")
        self._kind = kind
        self.location = self._records.location.removesuffix("/_versions")

    def current(self) -> int:
        """Return the latest version, or 0 if there is none. Exponential search avoids listing a long log."""
        low, high = 0, 1
        while self._records.has(_version_file_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._records.has(_version_file_name(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, version: int | None = None) -> dict:
        """Read the commit record for a version, by default the current one."""
        file_name = _version_file_name(self.current() if version is None else version)
        if not self._records.has(file_name):
            raise NothingSavedError(f"no {self._kind} is saved in {self.location}")
        record = json.loads(self._records.read_text(file_name))
        kind = record.pop("kind")
        if kind != self._kind:
            raise NothingSavedError(
                f"{self.location} holds a {kind}, not a {self._kind}"
            )
        return record

    def publish(self, record: dict, after: int | None = None) -> None:
        """Commit a new version. Raise if `after` is given and is no longer the current version."""
        version = (self.current() if after is None else after) + 1
        payload = json.dumps({"kind": self._kind, **record})
        if not self._records.create_text(_version_file_name(version), payload):
            raise WriteConflictError(
                f"another writer published version {version} of {self.location}"
            )

    @staticmethod
    def new_part() -> str:
        """Return a unique path for new data files, relative to the versioned folder."""
        return f"data/{uuid.uuid4().hex}"


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"
