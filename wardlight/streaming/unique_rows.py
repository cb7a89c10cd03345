"""An append-only streaming sink that deduplicates rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.extracts import deduplicate_by_key
from wardlight.sources.versions import Version
from wardlight.streaming.arrivals import StreamSource
from wardlight.streaming.commits import VersionedBatchSink
from wardlight.streaming.totals import Transform


class DeduplicatingSink(VersionedBatchSink):
    """Apply ``transform`` and append the rows, deduplicated on the integer ``key`` across all batches.

    The table is the union of its committed versions, and no separate state is stored. Each version's
    label records its key range. A batch is checked only against versions with an overlapping range,
    reading just their key column, so per-batch cost does not grow with table size when keys are
    mostly increasing. Duplicates are reduced map-side, so a heavily repeated key cannot overload a task.
    """

    def __init__(
        self, arrivals: StreamSource, table_path: str, key: str, transform: Transform
    ):
        super().__init__(arrivals, table_path)
        self._key = key
        self._prepare = transform

    def current(self) -> DataFrame:
        """Return the rows of all committed batches."""
        versions = self._versions.committed()
        return self._read(versions) if versions else self._prepare(self._no_rows())

    def new_rows(self, batch_df: DataFrame, min_key: int, max_key: int) -> DataFrame:
        """Transform and deduplicate the batch, dropping already committed keys in ``[min_key, max_key]``."""

        def overlaps_key_range(version: Version) -> bool:
            _, version_min_key, version_max_key = map(int, version.label.split("_"))
            return version_min_key <= max_key and min_key <= version_max_key

        deduplicated_df = deduplicate_by_key(
            self._prepare(batch_df), self._key, F.col(self._key)
        )
        if versions := self._versions.committed(overlaps_key_range):
            deduplicated_df = deduplicated_df.join(
                self._read(versions).filter(F.col(self._key).between(min_key, max_key)),
                self._key,
                "left_anti",
            )
        return deduplicated_df

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        min_key, max_key = (
            bound or 0
            for bound in batch_df.agg(F.min(self._key), F.max(self._key)).first()
        )
        new_rows_df = self.new_rows(batch_df, min_key, max_key)
        self._versions.commit(
            f"{batch_id}_{min_key}_{max_key}",
            lambda path: new_rows_df.write.parquet(f"{path}/rows"),
        )

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        return self._spark.read.parquet(
            *(f"{version.path}/rows" for version in versions)
        )
