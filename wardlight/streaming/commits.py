"""A streaming sink that commits each micro-batch exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from wardlight.sources.files import Location
from wardlight.sources.versions import VersionedFolder
from wardlight.streaming.arrivals import StreamSource


class VersionedBatchSink(ABC):
    """Commits one version per micro-batch, with a label that starts with the batch ID.

    Writes are idempotent: a batch that Spark replays after a restart is detected by its ID and skipped.
    """

    def __init__(self, arrivals: StreamSource, folder: str, retain: int | None = None):
        self._spark = arrivals.spark
        self._arrivals = arrivals
        self._folder = folder
        self._versions = VersionedFolder(self._spark, f"{folder}/results", retain)

    def run(self, interval: str | None = None) -> DataFrame:
        """Process the data that has arrived since the last run and return the result."""
        checkpoint = Location(self._spark, f"{self._folder}/progress")
        if self._versions.latest() and not checkpoint.exists():
            raise RuntimeError(
                f"{self._folder} has results but has lost its progress; use a new folder"
            )
        self._arrivals.run(self.add_batch, checkpoint.path, interval)
        return self.current()

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a version that includes this batch, unless it is already committed."""
        latest = self._versions.latest()
        expected_id = int(latest.label.partition("_")[0]) + 1 if latest else 0
        if batch_id == expected_id:
            self._commit(batch_df, batch_id)
        elif batch_id != expected_id - 1:
            raise RuntimeError(
                f"{self._folder} expects batch {expected_id}, but its progress is at {batch_id}"
            )

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    @abstractmethod
    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the version for a new batch."""

    def _no_rows(self) -> DataFrame:
        return self._spark.createDataFrame([], self._arrivals.schema).limit(0)
