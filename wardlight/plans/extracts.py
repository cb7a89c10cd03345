"""Jobs that read, compare, combine and export the two request extracts.

The archive is the 2009 extract, stored as raw CSV lines. The current extract is a Parquet table.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.numbers import finite_or_null, parse_number
from wardlight.functions.times import parse_time
from wardlight.operators.boroughs import reduce_requests
from wardlight.operators.column_stats import cast_to_inferred_types, unpivot_typed_cells
from wardlight.operators.columns import cast_to_strings, field_identity
from wardlight.operators.extracts import (
    union_by_name,
    check_same_fields,
    deduplicate_by_key,
    upsert,
)
from wardlight.operators.partitioning import repartition_small_input
from wardlight.operators.profiling import compute_type_shares
from wardlight.plans.lookups import load_gazetteer
from wardlight.sources.csv_files import GZIP, read_stored_csv, store_csv, write_csv
from wardlight.sources.csv_lines import CsvLines
from wardlight.sources.files import Location, fingerprint_files
from wardlight.sources.keyed_files import KeyedFiles
from wardlight.sources.scratch import freeze, resolve_output_folder
from wardlight.sources.tables import (
    ARCHIVE_LINES,
    REQUEST_COLUMNS,
    REQUESTS,
    ZIP_COLUMNS,
    build_schema_ddl,
    write_table,
)
from wardlight.sources.versions import Version, VersionedFolder

ARCHIVE_ORIGIN = "archive"

_KEYED_FILES = KeyedFiles(f"{REQUESTS.schema}, origin string", "unique_key")

_log = logging.getLogger(__name__)


def read_archive_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Read the archive with every column as a string, and write its malformed lines to ``malformed``."""
    archive = _load_archive(spark, data_dir)
    archive.malformed().write.parquet(
        f"{resolve_output_folder(spark, output)}/malformed"
    )
    return archive.records()


def list_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive's columns, each with a name that is safe to use as an identifier."""
    return _load_archive(spark, data_dir).header_fields()


def compare_extract_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's base type distribution and null share between the two extracts.

    ``type_shift`` is the total variation distance: the share of cells that would have to change
    type for the distributions to match.
    """
    archive = compute_type_shares(_load_archive(spark, data_dir).records()).alias(
        "archive"
    )
    current = compute_type_shares(
        cast_to_strings(REQUESTS.read(spark, data_dir))
    ).alias("later")
    share_diffs = F.zip_with(
        "archive.type_shares", "later.type_shares", lambda a, b: F.abs(a - b)
    )
    return archive.join(current, "column_name").select(
        "column_name",
        F.col("archive.dominant_type").alias("archive_type"),
        F.col("later.dominant_type").alias("current_type"),
        F.col("archive.null_share").alias("archive_null_share"),
        F.col("later.null_share").alias("current_null_share"),
        (F.aggregate(share_diffs, F.lit(0.0), lambda acc, x: acc + x) / 2).alias(
            "type_shift"
        ),
    )


def append_request_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    compression: str | None = GZIP,
    output: str | None = None,
) -> DataFrame:
    """Validate that both extracts have the same fields, and write their union as one CSV dataset.

    A rerun reuses the existing dataset, or writes a new version if either extract has changed.
    """
    version = combine_extracts(
        spark, data_dir, resolve_output_folder(spark, output), compression
    )
    return read_combined(spark, version)


def combine_extracts(
    spark: SparkSession, data_dir: str, folder: str, compression: str | None = GZIP
) -> Version:
    """Return the version of ``<folder>/combined`` that matches the input extracts, writing it if needed."""
    archive = load_validated_archive(spark, data_dir)

    def write_version(path: str) -> None:
        archive.malformed().write.parquet(f"{path}/malformed")
        current = cast_to_strings(
            repartition_small_input(REQUESTS.read(spark, data_dir))
        )
        combined = union_by_name(archive.records(), current)
        observation = Observation()
        write_csv(
            combined.observe(observation, F.count("*").alias("rows")),
            f"{path}/rows",
            compression=compression,
        )
        row_count = observation.get["rows"]
        Location(spark, f"{path}/row_count.txt").make_file(f"{row_count}\n")
        _log.info("Wrote %d rows to %s", row_count, path)

    input_fingerprint = fingerprint_files(
        spark, ARCHIVE_LINES.path(data_dir), REQUESTS.path(data_dir)
    )
    return VersionedFolder(spark, f"{folder}/combined").ensure(
        input_fingerprint, write_version
    )


def read_combined(spark: SparkSession, version: Version) -> DataFrame:
    """Read the rows written by :func:`combine_extracts`."""
    return read_stored_csv(
        spark, f"{version.path}/rows", build_schema_ddl(REQUEST_COLUMNS)
    )


def upsert_request_extracts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain a table with one row per request: load the archive, then upsert the current extract by key.

    ``origin`` is ``archive``, ``replaced`` or ``inserted``. Each load or merge commits a new
    version of ``requests``, so an interrupted write leaves the table unchanged.
    A merge rewrites only the files containing its keys; :func:`read_keyed_version` resolves the rest.
    If the archive changes, it is reloaded and rows merged from later extracts take precedence.
    """
    table = VersionedFolder(spark, f"{resolve_output_folder(spark, output)}/requests")
    archive = load_validated_archive(spark, data_dir)
    latest_version = table.latest()
    archive_fingerprint, current_fingerprint = (
        fingerprint_files(spark, source.path(data_dir))
        for source in (ARCHIVE_LINES, REQUESTS)
    )

    def load_archive(path: str) -> None:
        df = _parse_and_deduplicate_archive(archive, path)
        if latest_version:
            previously_merged = read_keyed_version(spark, latest_version).filter(
                F.col("origin") != ARCHIVE_ORIGIN
            )
            df = upsert(df, previously_merged.drop("origin"), "unique_key")
        _KEYED_FILES.write(df, path, ranged=bool(latest_version))

    is_archive_loaded = latest_version and latest_version.label.startswith(
        f"{archive_fingerprint}_"
    )
    base_version = (
        latest_version
        if is_archive_loaded
        else table.commit(ARCHIVE_ORIGIN, load_archive)
    )

    def merge_updates(path: str) -> None:
        updates = REQUESTS.read(spark, data_dir)
        _KEYED_FILES.rewrite(
            base_version,
            updates,
            lambda target: upsert(target, updates, "unique_key"),
            path,
        )

    return read_keyed_version(
        spark,
        table.ensure(f"{archive_fingerprint}_{current_fingerprint}", merge_updates),
    )


def read_keyed_version(spark: SparkSession, version: Version) -> DataFrame:
    """Read one version of the table maintained by :func:`upsert_request_extracts`."""
    return _KEYED_FILES.read(spark, version)


def export_reduced_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    single_file: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Export the seven columns that the heat and noise analyses need, with repaired boroughs.

    Writes the CSV folder ``reduced_requests``, or ``reduced_requests.csv`` if ``single_file`` is set.
    """
    reduced = reduce_requests(
        REQUESTS.read(spark, data_dir), load_gazetteer(spark, data_dir)
    )
    path = f"{resolve_output_folder(spark, output)}/reduced_requests{'.csv' if single_file else ''}"
    return store_csv(reduced, path, single_file=single_file, keep_empty=False)


def load_typed_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write requests with parsed timestamps and numeric coordinates to ``typed_requests``.

    A value that fails to parse becomes null and is counted in the row's ``failed_fields``.
    """
    source_columns = ("created_date", "closed_date", "latitude", "longitude")
    parsed_columns = ("created_at", "closed_at", "latitude", "longitude")
    typed = (
        REQUESTS.read(spark, data_dir)
        .select(
            "unique_key",
            parse_time(F.col("created_date")).alias("created_at"),
            parse_time(F.col("closed_date")).alias("closed_at"),
            "complaint_type",
            "incident_zip",
            parse_number(F.col("latitude")).alias("latitude"),
            parse_number(F.col("longitude")).alias("longitude"),
            _count_non_null_fields(source_columns).alias("filled_before"),
        )
        .withColumns(
            {name: finite_or_null(F.col(name)) for name in ("latitude", "longitude")}
        )
        .withColumn(
            "failed_fields",
            F.col("filled_before") - _count_non_null_fields(parsed_columns),
        )
        .drop("filled_before")
    )
    return write_table(typed, f"{resolve_output_folder(spark, output)}/typed_requests")


def load_inferred_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cast each request column to a type that fits all its values, and write to ``inferred_requests``.

    The schema depends on the data, so the result is unpivoted to one row per cell, with a value column per type.
    """
    typed = write_with_inferred_types(
        REQUESTS.read(spark, data_dir),
        f"{resolve_output_folder(spark, output)}/inferred_requests",
    )
    return unpivot_typed_cells(typed, "unique_key")


def write_with_inferred_types(df: DataFrame, path: str) -> DataFrame:
    """Write and return a DataFrame with inferred types. ZIP columns stay strings, regardless of naming style."""
    zip_fields = set(map(field_identity, ZIP_COLUMNS))
    zip_columns = [name for name in df.columns if field_identity(name) in zip_fields]
    return write_table(cast_to_inferred_types(df, zip_columns), path)


def _count_non_null_fields(columns: Iterable[str]) -> Column:
    return sum(F.col(name).isNotNull().cast("int") for name in columns)


def _load_archive(spark: SparkSession, data_dir: str) -> CsvLines:
    return CsvLines(ARCHIVE_LINES.read(spark, data_dir), REQUEST_COLUMNS)


def load_validated_archive(spark: SparkSession, data_dir: str) -> CsvLines:
    """Load the archive and validate its header, if present, against the current extract's columns."""
    archive = _load_archive(spark, data_dir)
    if archive.header is not None:
        current_columns = spark.read.parquet(REQUESTS.path(data_dir)).columns
        check_same_fields(archive.header.split(","), current_columns)
        check_same_fields(current_columns, REQUEST_COLUMNS)
    return archive


def _parse_and_deduplicate_archive(archive: CsvLines, path: str) -> DataFrame:
    """Return the last record per key. Each line is validated once; rejected lines are written under ``path``."""
    lines = freeze(archive.checked())
    line_columns = ("line_no", "line_text")
    # Check the key on the raw line, not the parsed field, so each branch only parses its own records.
    well_formed = F.col("well_formed")
    has_key = F.col("line_text").rlike(r'\A("?)\d{1,18}\1,')
    lines.filter(~well_formed).select(*line_columns).write.parquet(f"{path}/malformed")
    archive.split(lines.filter(well_formed & ~has_key), *line_columns).write.parquet(
        f"{path}/without_key"
    )
    records = archive.split(lines.filter(well_formed & has_key), "line_no")
    keyed = records.withColumn("unique_key", F.col("unique_key").cast("bigint"))
    deduplicated = deduplicate_by_key(keyed, "unique_key", F.desc("line_no")).drop(
        "line_no"
    )
    return deduplicated.withColumn("origin", F.lit(ARCHIVE_ORIGIN))
