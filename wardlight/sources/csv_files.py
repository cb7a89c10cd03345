"""Read and write CSV files with a header, where quotes are escaped by doubling and backslashes are literal.

Whitespace, quotes, line breaks and leading zeros survive a round trip. Writers never
overwrite existing output; each fails if its path exists.
"""

import math
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.functions.text import quote
from wardlight.sources.files import Location, ManagedFolder

# Compression codec for outputs that would be many times larger than their source. Most CSV tools support it.
GZIP = "gzip"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is the NUL character, which would be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINE_END = "\n"

# Each part file is read by a single task, so cap its size in cells to account for wide rows.
_CELLS_PER_PART = 4_000_000


def read_csv(
    spark: SparkSession, paths: Sequence[str], *, line_breaks: bool = False
) -> DataFrame:
    """Read CSV files or folders into one DataFrame of string columns, with empty strings as null.

    A file with a mismatched header fails the read instead of producing misaligned columns.
    With ``line_breaks``, files are not splittable, so each is read by a single task.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, multiLine=line_breaks
    )
    return reader.csv(list(paths))


def read_multiline_csv(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Read multiline CSV and return the valid records and the ``line_text`` of those with a wrong field count."""
    schema = read_csv(spark, paths, line_breaks=True).schema
    corrupt_col = f"damaged_{uuid.uuid4().hex}"
    reader = spark.read.options(
        **_CSV_OPTIONS,
        enforceSchema=False,
        multiLine=True,
        columnNameOfCorruptRecord=corrupt_col,
    )
    df = reader.csv(
        list(paths), schema=StructType([*schema]).add(corrupt_col, "string")
    )
    # Spark only checks the field count when every column is read, so reference them all to prevent column pruning.
    force_full_read = F.length(F.concat_ws("", *map(quote, schema.names))) >= 0
    is_valid = F.col(corrupt_col).isNull() & force_full_read
    return df.filter(is_valid).drop(corrupt_col), df.filter(~is_valid).select(
        F.col(corrupt_col).alias("line_text")
    )


def read_stored_csv(
    spark: SparkSession, path: str, schema: StructType | str, *, keep_empty: bool = True
) -> DataFrame:
    """Read CSV written by this module. A header that does not match the schema fails the read.

    With ``keep_empty``, ``""`` is read as an empty string and only missing values are null.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, multiLine=True, lineSep=_LINE_END
    )
    if keep_empty:
        # Spark reads "" as null unless nullValue is set to a different sentinel.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.csv(path, schema=schema)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    split_by: str | None = None,
    compression: str | None = None,
) -> None:
    """Write a folder of CSV part files, with an optional ``compression`` codec such as ``gzip`` or ``lz4``.

    ``split_by`` partitions the output by that column, with one subfolder per value.
    """
    writer = _build_writer(df, math.ceil(_CELLS_PER_PART / len(df.columns)))
    (writer.partitionBy(split_by) if split_by else writer).csv(
        path, compression=compression
    )


def write_csv_file(
    df: DataFrame, path: str, order: Sequence[Column | str] = ()
) -> None:
    """Write a single CSV file with a header, sorted by ``order`` if given.

    The file is staged and moved into place once complete. A single task writes it, so use this
    only for results small enough to open on one machine.
    """
    spark = df.sparkSession
    staging = ManagedFolder(
        spark, posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}")
    )
    try:
        parts_dir = f"{staging.path}/parts"
        output_df = df.repartition(1)
        _build_writer(
            output_df.sortWithinPartitions(*order) if order else output_df,
            rows_per_part=0,
        ).csv(parts_dir)
        (part_name,) = (
            name
            for name in Location(spark, parts_dir).names()
            if name.startswith("part-")
        )
        Location(spark, f"{parts_dir}/{part_name}").move_to(Location(spark, path))
    finally:
        staging.remove()


def store_csv(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    order: Sequence[str] = (),
    keep_empty: bool = True,
) -> DataFrame:
    """Write a DataFrame as CSV and read it back to avoid recomputing it.

    ``order`` only applies when ``single_file`` is set.
    """
    if single_file:
        write_csv_file(df, path, order)
    else:
        write_csv(df, path)
    return read_stored_csv(df.sparkSession, path, df.schema, keep_empty=keep_empty)


def _build_writer(df: DataFrame, rows_per_part: int) -> DataFrameWriter:
    return df.write.options(
        **_CSV_OPTIONS, lineSep=_LINE_END, maxRecordsPerFile=rows_per_part
    )
