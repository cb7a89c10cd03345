"""File and folder operations on any storage the session can access, using the Hadoop FileSystem API."""

import re
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._store.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing folder."""
        return self.exists() and self._store.getFileStatus(self._path).isDirectory()

    def first_bytes(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the start of the file."""
        with closing(self._store.open(self._path)) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def text(self) -> str:
        """Read the whole file as UTF-8 text."""
        with closing(self._store.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._store.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create this folder and any missing parents. Fails if it already exists."""
        if self.exists() or not self._store.mkdirs(self._path):
            raise FileExistsError(self.path)

    def make_file(self, content: str = "") -> None:
        """Create a small text file at this path. Fails if it already exists."""
        with closing(self._store.create(self._path, False)) as stream:
            stream.write(content.encode())

    def move_to(self, target: "Location") -> None:
        """Rename this file to ``target``. Fails if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._store.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder(Location):
    """A folder created by the current run. This module cannot delete any other path."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.make_folder()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._store.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder and its contents when the Spark application exits."""
        self._store.deleteOnExit(self._path)


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return ``(path, length, modificationTime)`` for all non-hidden, non-empty files under the paths."""
    return spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    ).drop("content")


def read_first_file_columns(df: DataFrame) -> set[str]:
    """Read the column names from the footer of a Parquet table's first file, without running a Spark job."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return set()
    apache = spark._jvm.org.apache
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    parquet = apache.parquet.hadoop
    path = apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    with closing(
        parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(path, conf)
        )
    ) as reader:
        return set(
            re.findall(
                r"\[(\w+)[],]",
                reader.getFileMetaData().getSchema().getColumns().toString(),
            )
        )


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a short digest of the path, size and modification time of all files under the paths."""
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return (
        list_files(spark, *paths)
        .agg(F.lower(F.hex(F.coalesce(digest, F.lit(0)))))
        .first()[0]
    )
