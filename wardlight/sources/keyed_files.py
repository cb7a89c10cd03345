"""Copy-on-write versions of a keyed table, which share unchanged files to keep small updates cheap.

Rows are sorted by key, and each file holds one key range. A version consists of the files in its
own ``rows`` folder plus those carried over from earlier versions, listed in its manifest. Only
file names are collected to the driver, as when Spark lists any table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.sources.files import Location, escape_glob_path
from wardlight.sources.versions import Version

CARRIED_FILES_MANIFEST = "carried_files.txt"


@dataclass(frozen=True)
class KeyedFiles:
    """Reads and writes versions of a table with the given schema and key."""

    schema: str
    key: str

    def read(self, spark: SparkSession, version: Version) -> DataFrame:
        """Read all rows of a version."""
        return self._scan(spark, version, _list_version_files(spark, version))

    def write(
        self,
        df: DataFrame,
        path: str,
        carried_files: Sequence[str] = (),
        *,
        ranged: bool = False,
    ) -> None:
        """Write a new version. Set ``ranged`` to skip the shuffle if ``df`` is already range-partitioned by key."""
        partitioned_df = df if ranged else df.repartitionByRange(self.key)
        partitioned_df.sortWithinPartitions(self.key).write.parquet(f"{path}/rows")
        Location(df.sparkSession, f"{path}/{CARRIED_FILES_MANIFEST}").make_file(
            "\n".join(carried_files)
        )

    def rewrite(
        self,
        version: Version,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        path: str,
    ) -> None:
        """Write a new version by applying ``transform`` to the files that contain any key in ``keys_df``.

        Other files are carried over unchanged. The lookup scans only the key column, and only the
        row groups between the minimum and maximum key. ``transform`` must return rows
        range-partitioned by key, as those partitions become the new files.
        """
        spark = keys_df.sparkSession
        keys_df = keys_df.select(self.key)
        files, (low, high) = (
            _list_version_files(spark, version),
            keys_df.agg(F.min(self.key), F.max(self.key)).first(),
        )
        stored_df = self._scan(spark, version, files).select(
            self.key, "_metadata.file_name"
        )
        # Spark underestimates one column of a wide, compressed table and would otherwise broadcast millions of keys.
        distinct_keys_df = keys_df.distinct().hint("merge")
        matched_df = stored_df.filter(F.col(self.key).between(low, high)).join(
            distinct_keys_df, self.key, "left_semi"
        )
        affected_names = {
            name for name, in matched_df.select("file_name").distinct().collect()
        }
        df = self._scan(
            spark, version, [file for file in files if basename(file) in affected_names]
        )
        self.write(
            transform(df),
            path,
            [file for file in files if basename(file) not in affected_names],
            ranged=True,
        )

    def _scan(
        self, spark: SparkSession, version: Version, files: Sequence[str]
    ) -> DataFrame:
        paths = [escape_glob_path(f"{dirname(version.path)}/{file}") for file in files]
        return spark.read.schema(self.schema).parquet(*paths)


def _list_version_files(spark: SparkSession, version: Version) -> list[str]:
    """List a version's files. Paths are relative to the table root so that the table can be moved."""
    part_names = [
        name
        for name in Location(spark, f"{version.path}/rows").names()
        if name.startswith("part-")
    ]
    manifest = Location(spark, f"{version.path}/{CARRIED_FILES_MANIFEST}")
    carried_files = manifest.text().splitlines() if manifest.exists() else []
    return [
        *carried_files,
        *(f"{basename(version.path)}/rows/{name}" for name in part_names),
    ]
