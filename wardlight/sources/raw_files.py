"""Readers that conform raw downloads to the table schemas in :mod:`wardlight.sources.tables`.

Parquet files are assumed to conform already. CSV records are never silently repaired or dropped.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wardlight.operators.columns import rename_to_match, select_ranges
from wardlight.operators.ordering import add_row_ids
from wardlight.sources.csv_files import read_csv, read_multiline_csv
from wardlight.sources.csv_lines import CsvLines
from wardlight.sources.files import Location, list_files
from wardlight.sources.tables import LOT_FIELDS, REQUEST_COLUMNS, Table

CSV, PARQUET = "csv", "parquet"

# File extensions that Spark recognizes as compressed text.
_COMPRESSED_EXTENSIONS = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst")

_log = logging.getLogger(__name__)


def refuse(rejects: DataFrame) -> None:
    """Raise ValueError if any line was rejected."""
    if row := rejects.first():
        raise ValueError(
            f"{row.source_file} has a line with {row.reason}: {row.line_text[:200]!r}"
        )


@dataclass
class RejectsWriter:
    """Appends rejected lines to the Parquet table at ``path`` and counts them."""

    path: str
    count: int = 0

    def __call__(self, rejects: DataFrame) -> None:
        if rejects.isEmpty():
            return
        observation = Observation()
        observed_df = rejects.observe(observation, F.count("*").alias("lines"))
        observed_df.write.parquet(self.path, mode="append" if self.count else "error")
        self.count += observation.get["lines"]
        _log.warning("Set %d lines aside in %s", observation.get["lines"], self.path)


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading raw files.

    :param file_format: ``csv`` or ``parquet``; detected from the files' first bytes by default
    :param line_breaks: allow quoted CSV values to span lines; each file is then read by a single task
    :param reject: callback that receives ``(source_file, reason, line_text)`` for rejected lines
    """

    file_format: str | None = None
    line_breaks: bool = False
    reject: Callable[[DataFrame], None] = refuse


def detect_format(spark: SparkSession, *paths: str) -> str:
    """Detect the format from the first and last file under each path. Raises if it is mixed or unknown."""

    def sniff_format(file: str) -> str | None:
        head = Location(spark, file).first_bytes(4096)
        if file.endswith(_COMPRESSED_EXTENSIONS) or b"\0" not in head:
            return CSV
        return PARQUET if head.startswith(b"PAR1") else None

    sample_files = (
        list_files(spark, path).agg(F.min("path"), F.max("path")).first()
        for path in paths
    )
    formats = {
        sniff_format(file) for files in sample_files for file in files if file
    } or {CSV}
    if len(formats) > 1 or None in formats:
        raise ValueError(
            f"cannot tell whether {', '.join(paths)} is CSV or Parquet; name the file format"
        )
    return formats.pop()


def read_any(
    spark: SparkSession, *paths: str, reading: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read Parquet tables, or CSV files with matching headers, into one DataFrame. CSV columns are strings."""
    file_format = reading.file_format or detect_format(spark, *paths)
    if file_format == PARQUET:
        return spark.read.parquet(*paths)
    if file_format != CSV:
        raise ValueError(
            f"the file format must be {CSV} or {PARQUET}, not {file_format}"
        )

    if reading.line_breaks:
        valid_df, malformed_df = read_multiline_csv(spark, paths)
    else:
        csv_lines = CsvLines.of_files(spark, paths, read_csv(spark, paths).columns)
        valid_df = csv_lines.records()
        malformed_df = csv_lines.malformed()
    reading.reject(
        _format_rejects(
            malformed_df,
            "broken quotes or a wrong number of fields",
            F.col("line_text"),
        )
    )
    return valid_df


def read_requests(
    spark: SparkSession, *paths: str, reading: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read request exports, matching columns by name and ignoring case and punctuation.

    If the export has the full number of columns, unrecognized names are mapped by position.
    Records with a non-integer key are rejected.
    """
    requests_df = rename_to_match(
        read_any(spark, *paths, reading=reading), REQUEST_COLUMNS
    )
    if len(requests_df.columns) == len(REQUEST_COLUMNS):
        name_pairs = zip(requests_df.columns, REQUEST_COLUMNS, strict=True)
        requests_df = requests_df.toDF(
            *(name if name in REQUEST_COLUMNS else field for name, field in name_pairs)
        )
    return _with_numeric_key(requests_df, "unique_key", reading)


def read_lots(
    spark: SparkSession, paths: Sequence[str], reading: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read tax lots from per-borough CSV files that share the same column headers, such as ``YearBuilt``.

    If the files have no ``lot_id``, IDs are assigned by file name and row position.
    """
    lots_df = read_any(spark, *paths, reading=reading)
    if "source_file" not in lots_df.columns:
        lots_df = lots_df.withColumn("source_file", F.col("_metadata.file_name"))
    lots_df = rename_to_match(lots_df, ["lot_id", *LOT_FIELDS])
    if "lot_id" in lots_df.columns:
        return _with_numeric_key(lots_df, "lot_id", reading).select(
            "lot_id", "source_file", *LOT_FIELDS
        )
    return add_row_ids(
        lots_df.select("source_file", *LOT_FIELDS), by_file=True
    ).withColumnRenamed("id", "lot_id")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_no, line_text)``, numbered from 1 by file name and line position."""
    if detect_format(spark, path) == PARQUET:
        return spark.read.parquet(path)
    return add_row_ids(spark.read.text(path), by_file=True).selectExpr(
        "id + 1 AS line_no", "value AS line_text"
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read one saved census response per file. IDs increase with modification time; empty files are skipped."""
    files_df = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_modification_time AS fetched_at", "_metadata.file_path", "value"
    )
    return add_row_ids(files_df, F.struct("fetched_at", "file_path")).selectExpr(
        "id AS response_id",
        "fetched_at",
        "concat_ws(',', json_object_keys(get_json_object(value, '$.tables'))) AS table_ids",
        "value AS body_text",
    )


def read_census_csv(
    spark: SparkSession, path: str, table: Table, reading: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read a census CSV, drop ``geoid`` and map the leading columns to the schema of ``table`` by position."""
    schema = StructType.fromDDL(table.schema)
    raw_df = read_any(spark, path, reading=reading).drop("geoid")
    renamed_df = select_ranges(raw_df, (1, len(schema))).toDF(*schema.names)
    # Cast through double because counts are often saved as 123.0, which does not parse as an integer.
    numeric_casts = {
        field.name: F.col(field.name).cast("double").cast(field.dataType)
        for field in schema
        if field.dataType != StringType()
    }
    return renamed_df.withColumns(numeric_casts)


def _with_numeric_key(df: DataFrame, key_col: str, reading: ReadOptions) -> DataFrame:
    numeric_key = F.col(key_col).try_cast("bigint")
    line = F.to_csv(F.struct("*"), {"escape": '"'})
    reading.reject(
        _format_rejects(
            df.filter(numeric_key.isNull()), f"no whole number as its {key_col}", line
        )
    )
    return df.withColumn(key_col, numeric_key).filter(F.col(key_col).isNotNull())


def _format_rejects(df: DataFrame, reason: str, line: Column) -> DataFrame:
    source_file = F.col("_metadata.file_path")
    return df.select(
        source_file.alias("source_file"),
        F.lit(reason).alias("reason"),
        line.alias("line_text"),
    )
