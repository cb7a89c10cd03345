"""Working storage in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is kept there survives the loss of any executor.
"""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wardlight.session import temporary_settings
from wardlight.sources.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_COMPACT_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_log = logging.getLogger(__name__)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one if none is set."""
    sc = spark.sparkContext
    active_folder = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_folder
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        folder = _create_temp_folder(spark, tempfile.gettempdir())
    if not active_folder:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch folder that is deleted when the application exits."""
    if output:
        return output.rstrip("/")
    folder = _create_temp_folder(spark, get_checkpoint_folder(spark))
    _log.info(
        "No output folder was named; %s serves until the application ends", folder
    )
    return folder


def freeze(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that all later actions see the same rows."""
    get_checkpoint_folder(table.sparkSession)
    return table.checkpoint()


def materialize_with_stats(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame like :func:`freeze`, but as Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, and a join multiplies the estimates of its inputs.
    Iteratively joining checkpoints therefore doubles the estimate's digit count at every step, until
    query planning hangs. Accurate statistics on one side of each join prevent this.
    """
    spark = table.sparkSession
    path = f"{_create_temp_folder(spark, get_checkpoint_folder(spark))}/rows"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def materialize_compressed(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet and clean up its shuffle files immediately.

    Use instead of :func:`freeze` for wide rows, whose checkpoint would be several times larger than the source.
    """
    with temporary_settings(table.sparkSession, _COMPACT_WRITE_CONF):
        return materialize_with_stats(table)


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, f"{parent}/wardlight-{uuid.uuid4().hex}")
    folder.remove_at_exit()
    return folder.path
