"""A streaming report that is updated incrementally from running totals."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.sources.tables import write_table
from wardlight.streaming.arrivals import StreamSource
from wardlight.streaming.commits import VersionedBatchSink

Transform = Callable[[DataFrame], DataFrame]

# Retain old versions for this many batches so that in-flight reads can finish.
_RETAINED_VERSIONS = 20


class RunningReport(VersionedBatchSink):
    """Aggregates each micro-batch, merges it into the stored totals and builds a report from them.

    ``count`` is any batch transformation that returns the ``keys`` plus columns that are additive
    across batches. ``report`` transforms the totals into the result; if omitted, the totals are returned.

    The totals and report are committed together, so every row is counted exactly once. Late data is
    never dropped, and the only state kept between batches is one row per key.
    """

    def __init__(
        self,
        arrivals: StreamSource,
        folder: str,
        keys: Sequence[str],
        count: Transform,
        report: Transform | None = None,
    ):
        super().__init__(arrivals, folder, _RETAINED_VERSIONS)
        self._keys = keys
        self._count = count
        self._report = report

    def current(self) -> DataFrame:
        """Return the report as of the last committed batch."""
        latest = self._versions.latest()
        if latest:
            return self._spark.read.parquet(
                f"{latest.path}/{'report' if self._report else 'totals'}"
            )
        empty_totals_df = self._count(self._no_rows())
        return self._report(empty_totals_df) if self._report else empty_totals_df

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df, latest = self._count(batch_df), self._versions.latest()
        if latest:
            previous_df = batch_df.sparkSession.read.schema(totals_df.schema).parquet(
                f"{latest.path}/totals"
            )
            sum_exprs = [
                F.sum(name).alias(name)
                for name in totals_df.columns
                if name not in self._keys
            ]
            totals_df = (
                totals_df.unionByName(previous_df).groupBy(*self._keys).agg(*sum_exprs)
            )

        def write_version(path: str) -> None:
            stored_df = write_table(totals_df, f"{path}/totals")
            if self._report:
                self._report(stored_df).write.parquet(f"{path}/report")

        self._versions.commit(str(batch_id), write_version)
