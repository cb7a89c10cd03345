"""Versioned outputs, replaced safely by writing a new version alongside the existing ones.

A version is a numbered subfolder with a label, such as ``000003-batch7``. It becomes visible only
once its commit marker exists, which is written last. Readers therefore never see a partial write, an
interrupted writer leaves the previous version current, and no atomic rename is needed. Concurrent
writers to the same folder are not supported.
"""

import re
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wardlight.sources.files import Location, ManagedFolder

COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME = re.compile(r"(\d+)-(.+)")


@dataclass(frozen=True, order=True)
class Version:
    """One version of an output. The label identifies the input it was built from."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """Manages the versions of one output.

    ``retain`` limits how many of the versions written by this instance are kept.
    Versions from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, retain: int | None = None):
        self._spark = spark
        self._path = path
        self._retain = retain
        self._written: deque[ManagedFolder] = deque()

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        committed = (
            version
            for version in reversed(self._versions())
            if self._marker(version).exists()
        )
        return next(committed, None)

    def committed(
        self, predicate: Callable[[Version], bool] = lambda version: True
    ) -> list[Version]:
        """Return the committed versions, oldest first, optionally filtered by ``predicate``."""
        return [
            version
            for version in self._versions()
            if predicate(version) and self._marker(version).exists()
        ]

    def commit(self, label: str, write_fn: Callable[[str], object]) -> Version:
        """Call ``write_fn`` on a new, empty version folder and commit the version if it succeeds."""
        number = max((version.number for version in self._versions()), default=0) + 1
        version = Version(number, label, f"{self._path}/{number:06d}-{label}")
        folder = ManagedFolder(self._spark, version.path)
        write_fn(version.path)
        self._marker(version).make_file()
        self._written.append(folder)
        if self._retain and len(self._written) > self._retain:
            self._written.popleft().remove()
        return version

    def ensure(self, label: str, write_fn: Callable[[str], object]) -> Version:
        """Return the latest version if its label matches; otherwise commit a new version with this label."""
        latest = self.latest()
        return (
            latest if latest and latest.label == label else self.commit(label, write_fn)
        )

    def _versions(self) -> list[Version]:
        matches = map(
            _VERSION_NAME.fullmatch, Location(self._spark, self._path).names()
        )
        return sorted(
            Version(int(match[1]), match[2], f"{self._path}/{match[0]}")
            for match in matches
            if match
        )

    def _marker(self, version: Version) -> Location:
        return Location(self._spark, f"{version.path}/{COMMIT_MARKER}")
