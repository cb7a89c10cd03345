"""Jobs for cell-level profiling and data quality reporting.

A stored profile has one row per cell, so it is gzipped unless ``compression`` is set to another codec
or ``none``. Report-only jobs, such as :func:`validity_counts`, do not write a profile and scan
the table only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.text import lookup_name
from wardlight.operators import ordering, profiling
from wardlight.operators.city_rules import city_rules
from wardlight.operators.columns import (
    ALL_COLUMNS,
    describe_columns,
    resolve_requested_columns,
    to_string_array,
)
from wardlight.operators.profiling import CellProfile
from wardlight.operators.reports import (
    REPORTS,
    Report,
    label_shares,
    collect_report_metrics,
    type_breakdown,
    type_distribution,
    validity_summary,
)
from wardlight.operators.rules import RuleSet
from wardlight.plans.extracts import combine_extracts, read_combined
from wardlight.sources.csv_files import GZIP, read_stored_csv, store_csv, write_csv
from wardlight.sources.csv_lines import CsvLines
from wardlight.sources.files import fingerprint_files
from wardlight.sources.listings import load_state_zips
from wardlight.sources.raw_files import RejectsWriter
from wardlight.sources.scratch import resolve_output_folder
from wardlight.sources.tables import ARCHIVE_LINES, REQUESTS, STATE_ZIP_LINES
from wardlight.sources.versions import VersionedFolder

# A sample user-supplied column selection, with one duplicate and two unknown column names.
EXAMPLE_REQUEST = (
    "incident_zip",
    "latitude",
    "created_date",
    "school_region",
    "incident_zip",
    "Borough",
    "lattitude",
)


def load_request_rules(spark: SparkSession, data_dir: str) -> RuleSet:
    """Load the built-in rules, using the state's ZIP codes from ``data_dir``."""
    return city_rules(load_state_zips(spark, data_dir))


def store_profile(
    df: DataFrame,
    requested_columns: Sequence[str],
    rules: RuleSet,
    path: str,
    *,
    order_by: str | None = None,
    by_file: bool = False,
    nulls_vote: bool = True,
    compression: str | None = None,
) -> DataFrame:
    """Profile the requested columns of any DataFrame, write the labelled cells as CSV and return them.

    If no columns are requested, skip profiling and return the available columns instead.
    """
    if not requested_columns:
        return describe_columns(df)
    columns = resolve_requested_columns(df.columns, requested_columns)
    cells = profiling.profile(
        df, columns, rules, order_by=order_by, by_file=by_file, nulls_vote=nulls_vote
    ).cells
    write_csv(cells, path, compression=compression)
    return cells


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read a profile written by :func:`store_profile`."""
    return read_stored_csv(spark, path, profiling.PROFILE_SCHEMA)


def publish_reports(
    spark: SparkSession,
    profile_path: str,
    folder: str,
    reports: Mapping[str, Report] = REPORTS,
) -> DataFrame:
    """Build reports from a stored profile, write each to ``<folder>/<name>`` and return their metrics."""
    profile = CellProfile.of(read_profile(spark, profile_path))
    return collect_report_metrics(_write_reports(profile, folder, reports))


def profile_all_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    compression: str | None = GZIP,
    output: str | None = None,
) -> DataFrame:
    """Profile every column of the requests table and write the labelled cells as CSV to ``profile``."""
    return profile_requested_columns(
        spark, data_dir, columns=[ALL_COLUMNS], compression=compression, output=output
    )


def profile_requested_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = EXAMPLE_REQUEST,
    compression: str | None = GZIP,
    output: str | None = None,
) -> DataFrame:
    """Profile the selected columns of the requests table, with a warning for each unknown name."""
    requests = REQUESTS.read(spark, data_dir)
    rules = load_request_rules(spark, data_dir)
    path = f"{resolve_output_folder(spark, output)}/profile"
    return store_profile(
        requests, columns, rules, path, order_by="unique_key", compression=compression
    )


def profile_standalone_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    compression: str | None = GZIP,
    output: str | None = None,
) -> DataFrame:
    """Profile the archive without reference data, using its own header and skipping ZIP validation.

    ``ordinal`` disambiguates duplicate column names. Malformed lines are written to ``malformed``.
    """
    output_dir = resolve_output_folder(spark, output)
    lines = ARCHIVE_LINES.read(spark, data_dir)
    column_names = [
        field.column_name
        for field in sorted(CsvLines(lines, ()).header_fields().collect())
    ]
    ordinals = [str(ordinal) for ordinal in range(1, len(column_names) + 1)]
    archive = CsvLines(lines, ordinals)
    RejectsWriter(f"{output_dir}/malformed")(archive.malformed())

    cells = profiling.profile(
        archive.records("line_no"), ordinals, city_rules(None), order_by="line_no"
    ).cells
    ordinal = F.col("column_name").cast("int")
    name = lookup_name(column_names, ordinal - 1)
    named_cells = cells.select(
        "id",
        ordinal.alias("ordinal"),
        name.alias("column_name"),
        "value",
        *profiling.LABEL_COLUMNS[1:],
    )
    write_csv(named_cells, f"{output_dir}/profile", compression=compression)
    return named_cells


def publish_profile_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    compression: str | None = GZIP,
    output: str | None = None,
) -> DataFrame:
    """Write the requests profile, publish the standard reports and return their metrics."""
    output_dir = resolve_output_folder(spark, output)
    profile_all_columns(spark, data_dir, compression=compression, output=output_dir)
    return publish_reports(spark, f"{output_dir}/profile", f"{output_dir}/reports")


def profile_and_report_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    compression: str | None = GZIP,
    output: str | None = None,
) -> DataFrame:
    """Run the full data quality pipeline: combine both exports, profile every cell and publish reports.

    Each stage commits a version of ``combined``, ``profile`` or ``reports`` tagged with a fingerprint
    of its inputs. A rerun with the same ``output`` reuses completed stages whose inputs are
    unchanged and recomputes the rest. Row IDs are assigned in order of key and content, so they
    do not depend on partitioning. Returns the share of each label per column.
    """
    output_dir = resolve_output_folder(spark, output)
    combined_version = combine_extracts(spark, data_dir, output_dir, compression)

    def write_profile(path: str) -> None:
        df = read_combined(spark, combined_version)
        # The archive can have duplicate keys with different values, so break ties with a row hash.
        sort_key = F.struct(
            F.col("unique_key").try_cast("bigint"),
            F.md5(F.to_json(to_string_array(df.columns))),
        )
        cell_profile = profiling.profile(
            df,
            df.columns,
            load_request_rules(spark, data_dir),
            order_by=sort_key,
            count_now=True,
        )
        write_csv(cell_profile.cells, f"{path}/cells", compression=compression)
        # Store the counts too, so the reports avoid rescanning the much larger cell-level data.
        cell_profile.counts.write.parquet(f"{path}/counts")

    input_fingerprint = f"combined{combined_version.number}-{fingerprint_files(spark, STATE_ZIP_LINES.path(data_dir))}"
    profile_version = VersionedFolder(spark, f"{output_dir}/profile").ensure(
        input_fingerprint, write_profile
    )
    counts = spark.read.parquet(f"{profile_version.path}/counts")

    def write_reports(path: str) -> None:
        _write_reports(
            CellProfile(read_profile(spark, f"{profile_version.path}/cells"), counts),
            path,
            REPORTS,
        )

    VersionedFolder(spark, f"{output_dir}/reports").ensure(
        f"profile{profile_version.number}", write_reports
    )
    return label_shares(counts)


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request the ``id`` used in the profile, so cells can be traced to their source row."""
    requests = REQUESTS.read(spark, data_dir).select(
        "unique_key", "created_date", "complaint_type"
    )
    return ordering.add_row_ids(requests, "unique_key")


def cell_base_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each cell parses as an integer, float or timestamp, and infer its base type."""
    return profiling.compute_type_flags(
        REQUESTS.read(spark, data_dir), keep=["unique_key"]
    )


def dominant_base_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each column's most frequent base type, both including and excluding nulls."""
    return profiling.find_dominant_types(REQUESTS.read(spark, data_dir))


def off_type_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cells that do not match their column's dominant type. The profile labels them ``unknown``."""
    return profiling.off_type_cells(REQUESTS.read(spark, data_dir), keep=["unique_key"])


def value_semantic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dictionary of each column's values, labelled by the rules for their own base type."""
    return profiling.build_value_dictionary(
        REQUESTS.read(spark, data_dir), load_request_rules(spark, data_dir)
    )


def base_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of cells of each base type per column."""
    return type_distribution(profiling.count_base_types(REQUESTS.read(spark, data_dir)))


def base_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shares of the four base types in wide format, one row per column."""
    return type_breakdown(profiling.count_base_types(REQUESTS.read(spark, data_dir)))


def validity_counts(
    spark: SparkSession, data_dir: str, *, nulls_vote: bool = True
) -> DataFrame:
    """Count valid, invalid and unvalidated cells per column and semantic type."""
    requests = REQUESTS.read(spark, data_dir)
    rules = load_request_rules(spark, data_dir)
    return validity_summary(
        profiling.count_labels(requests, rules, nulls_vote=nulls_vote)
    )


def validity_counts_without_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validity with nulls excluded from dominant type inference, so sparse columns are validated."""
    return validity_counts(spark, data_dir, nulls_vote=False)


def _write_reports(
    profile: CellProfile, folder: str, reports: Mapping[str, Report]
) -> dict[str, DataFrame]:
    return {
        name: store_csv(report(profile), f"{folder}/{name}")
        for name, report in reports.items()
    }
