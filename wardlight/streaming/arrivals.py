"""Streaming sources that ingest Parquet files in micro-batches."""

import json
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wardlight.sources.files import Location, list_files, escape_glob_path
from wardlight.sources.versions import Version, VersionedFolder

# Maximum files per micro-batch, so that a backlog is processed and committed incrementally.
FILES_PER_BATCH = 10_000

# Minimum number of micro-batches that a table's new files are split into.
MIN_BATCHES = 3

# By default Spark silently skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

_LEDGER_SCHEMA = "path string, length bigint, modificationTime timestamp, slice int, slices int, batch bigint"


class StreamSource(ABC):
    """A streaming source with a declared schema that passes each micro-batch to a callback."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def run(
        self,
        process_batch: Callable[[DataFrame, int], None],
        checkpoint_dir: str,
        interval: str | None,
    ) -> None:
        """Run from the checkpoint until caught up, or indefinitely with a trigger ``interval`` like ``5 minutes``."""
        self._look_for_more()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._stream().writeStream.foreachBatch(
            lambda df, batch_id: process_batch(self._rows(df), batch_id)
        )
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
        try:
            poll_seconds = interval and self._seconds(interval)
            while poll_seconds and not query.awaitTermination(poll_seconds):
                self._look_for_more()
            query.awaitTermination()
        finally:
            query.stop()

    @abstractmethod
    def _stream(self) -> DataFrame:
        """Return the streaming DataFrame whose progress Spark checkpoints."""

    def _rows(self, batch_df: DataFrame) -> DataFrame:
        """Resolve a micro-batch of the stream to its data rows."""
        return batch_df

    def _look_for_more(self) -> None:
        """Register new input with the stream, for sources where Spark does not discover it automatically."""

    def _reader(self, files_per_batch: int) -> DataStreamReader:
        return self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )

    def _seconds(self, interval: str) -> int:
        seconds_df = self.spark.sql(
            "SELECT unix_seconds(timestamp_seconds(0) + CAST(? AS INTERVAL))",
            [interval],
        )
        return max(1, seconds_df.first()[0])


class FolderStreamSource(StreamSource):
    """Streams existing and newly added Parquet files from a folder."""

    def _stream(self) -> DataFrame:
        return self._reader(FILES_PER_BATCH).schema(self.schema).parquet(self.path)


class TableStreamSource(StreamSource):
    """Streams a single-file or multi-file Parquet table in place, including files added later.

    New files are recorded in a ledger under ``ledger_dir`` at startup and once per interval, and
    distributed across several batches; if there are too few files, they are sliced by row index. Spark
    streams small JSON ticket files, each pointing to one batch in the ledger. Modifying or deleting a
    recorded file is an error, since its rows cannot be retracted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, ledger_dir: str
    ):
        super().__init__(spark, path, schema)
        self._entries = VersionedFolder(spark, f"{ledger_dir}/files")
        self._tickets = Location(spark, f"{ledger_dir}/tickets")
        self._entry_by_number: dict[int, Version] = {}

    def _stream(self) -> DataFrame:
        return (
            self._reader(1).schema("entry int, batch bigint").json(self._tickets.path)
        )

    def _rows(self, batch_df: DataFrame) -> DataFrame:
        (ticket,) = batch_df.collect()
        entry_df = self._read([self._entry_by_number[ticket.entry]])
        files = entry_df.filter(F.col("batch") == ticket.batch).collect()
        reader = self.spark.read.schema(self.schema)
        if Location(self.spark, self.path).is_folder():
            reader = reader.option("basePath", self.path)
        df = reader.parquet(*(escape_glob_path(file.path) for file in files))
        return df.filter(
            F.col("_metadata.row_index") % files[0].slices == files[0].slice
        )

    def _look_for_more(self) -> None:
        entries = self._entries.committed()
        files_df = list_files(self.spark, self.path)
        if entries:
            ledger_df = self._read(entries)
            if changed_file := ledger_df.join(
                files_df, files_df.columns, "left_anti"
            ).first():
                raise RuntimeError(
                    f"{changed_file.path} has changed or gone since it was taken in; use a new output"
                )
            files_df = files_df.join(ledger_df, "path", "left_anti")
        if file_count := files_df.count():
            entries.append(self._enter(files_df, file_count))
        self._entry_by_number = {entry.number: entry for entry in entries}
        self._issue_tickets(entries)

    def _enter(self, files_df: DataFrame, file_count: int) -> Version:
        """Assign files to batches and commit them as a ledger entry labeled with the batch count."""
        num_slices = math.ceil(MIN_BATCHES / file_count)
        files_per_batch = min(max(file_count // MIN_BATCHES, 1), FILES_PER_BATCH)
        position = F.row_number().over(Window.orderBy("path", "slice")) - 1
        sliced_df = files_df.withColumn(
            "slice", F.explode(F.lit(list(range(num_slices))))
        )
        entry_df = sliced_df.withColumns(
            {"slices": F.lit(num_slices), "batch": F.floor(position / files_per_batch)}
        )
        num_batches = math.ceil(file_count * num_slices / files_per_batch)
        return self._entries.commit(
            str(num_batches), lambda path: entry_df.write.parquet(f"{path}/rows")
        )

    def _issue_tickets(self, entries: Sequence[Version]) -> None:
        """Write any missing ticket files, staging each under a hidden name until it is complete."""
        if not self._tickets.exists():
            self._tickets.make_folder()
        existing_names = set(self._tickets.names())
        for entry in entries:
            for batch_index in range(int(entry.label)):
                if (
                    name := f"{entry.number:06d}-{batch_index:06d}.json"
                ) not in existing_names:
                    temp_file = Location(
                        self.spark, f"{self._tickets.path}/_{uuid.uuid4().hex}"
                    )
                    temp_file.make_file(
                        json.dumps({"entry": entry.number, "batch": batch_index})
                    )
                    temp_file.move_to(
                        Location(self.spark, f"{self._tickets.path}/{name}")
                    )

    def _read(self, entries: Sequence[Version]) -> DataFrame:
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(
            *(f"{entry.path}/rows" for entry in entries)
        )
