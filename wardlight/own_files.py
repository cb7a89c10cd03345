"""Entry points that read user-supplied files rather than a data folder.

Each accepts Parquet or CSV with a header, and detects the format unless ``file_format`` is set. Pass
``line_breaks`` if quoted values may span lines. Malformed lines are counted and written to ``rejected``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.times import EXPORT_TIMESTAMP_FORMAT
from wardlight.operators.city_rules import city_rules
from wardlight.operators.columns import describe_columns
from wardlight.operators.ordering import filter_by_row_ids
from wardlight.plans.buildings import write_building_age_rates
from wardlight.plans.extracts import write_with_inferred_types
from wardlight.plans.profiles import publish_reports, store_profile
from wardlight.sources import raw_files, tables
from wardlight.sources.csv_files import GZIP
from wardlight.sources.listings import parse_zip_domain
from wardlight.sources.raw_files import ReadOptions, RejectsWriter


def profile(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (),
    *,
    zips: str | None = None,
    order_by: str | None = None,
    time_format: str = EXPORT_TIMESTAMP_FORMAT,
    nulls_vote: bool = True,
    file_format: str | None = None,
    line_breaks: bool = False,
    compression: str | None = GZIP,
    output: str | None = None,
) -> DataFrame:
    """Profile the given columns, or ``:all``, of a CSV or Parquet table; list its columns if none are given.

    ``zips`` is a file of valid ZIP codes; without it, ZIP codes are not validated. Row ids follow the
    ``order_by`` column, or by default the file name and position in the file. The cells are written
    as CSV to the ``profile`` folder in ``output``.
    """
    if not columns:
        return describe_columns(
            raw_files.read_any(
                spark,
                path,
                reading=ReadOptions(file_format, line_breaks, _ignore_rejects),
            )
        )
    if not output:
        raise ValueError("name an output folder for the profile")
    df = raw_files.read_any(
        spark,
        path,
        reading=ReadOptions(
            file_format, line_breaks, RejectsWriter(f"{output}/rejected")
        ),
    )
    rules = city_rules(
        parse_zip_domain(raw_files.read_lines(spark, zips)) if zips else None,
        time_format,
    )
    options = {
        "order_by": order_by,
        "by_file": True,
        "nulls_vote": nulls_vote,
        "compression": compression,
    }
    return store_profile(df, columns, rules, f"{output}/profile", **options)


def report(spark: SparkSession, profile_path: str, *, output: str) -> DataFrame:
    """Write the standard reports for a stored profile, each to its own folder in ``output``."""
    return publish_reports(spark, profile_path, output)


def trace(
    spark: SparkSession,
    path: str,
    ids: Sequence[int],
    *,
    order_by: str | None = None,
    file_format: str | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Look up the source rows for ids from a profile created with the same options."""
    df = raw_files.read_any(
        spark, path, reading=ReadOptions(file_format, line_breaks, _ignore_rejects)
    )
    sort_key = F.col("row")[order_by] if order_by else None
    matched_rows = filter_by_row_ids(
        df.select(F.struct("*").alias("row")), ids, sort_key, by_file=True
    )
    return matched_rows.selectExpr("id AS profile_id", "row.*")


def load_typed(
    spark: SparkSession,
    path: str,
    *,
    file_format: str | None = None,
    line_breaks: bool = False,
    output: str,
) -> DataFrame:
    """Write a CSV or Parquet table to ``inferred`` in ``output``, with column types inferred from all values."""
    df = raw_files.read_any(
        spark,
        path,
        reading=ReadOptions(
            file_format, line_breaks, RejectsWriter(f"{output}/rejected")
        ),
    )
    return write_with_inferred_types(df, f"{output}/inferred")


def building_age(
    spark: SparkSession,
    requests: str,
    neighborhoods: str,
    lots: Sequence[str],
    *,
    line_breaks: bool = False,
    output: str,
) -> DataFrame:
    """Compute heat complaints per building by year built, from request, neighborhood and tax lot files."""
    read_options = ReadOptions(
        line_breaks=line_breaks, reject=RejectsWriter(f"{output}/rejected")
    )
    return write_building_age_rates(
        raw_files.read_requests(spark, requests, reading=read_options),
        raw_files.read_lots(spark, lots, read_options),
        raw_files.read_lines(spark, neighborhoods),
        output,
    )


def ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Sequence[str] = (),
    archive: str | None = None,
    lots: Sequence[str] = (),
    neighborhoods: str | None = None,
    zips: str | None = None,
    census_responses: str | None = None,
    census_income: str | None = None,
    census_age: str | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Ingest downloaded files as tables in a data folder, and return each table's row count.

    Malformed lines and records without a numeric key are written to ``rejected/<table>`` and also counted.
    """
    reject_writers: dict[str, RejectsWriter] = {}

    def build_read_options(table: tables.Table) -> ReadOptions:
        name = f"rejected/{table.name}"
        reject_writers[name] = RejectsWriter(f"{data_dir}/{name}")
        return ReadOptions(line_breaks=line_breaks, reject=reject_writers[name])

    dfs_by_table = {}
    if requests:
        requests_df = raw_files.read_requests(
            spark, *requests, reading=build_read_options(tables.REQUESTS)
        )
        dfs_by_table[tables.REQUESTS] = requests_df.select(*tables.REQUEST_COLUMNS)
    if lots:
        dfs_by_table[tables.TAX_LOTS] = raw_files.read_lots(
            spark, lots, build_read_options(tables.TAX_LOTS)
        )
    if census_responses:
        dfs_by_table[tables.CENSUS_RESPONSES] = raw_files.read_responses(
            spark, census_responses
        )
    text_sources = {
        tables.ARCHIVE_LINES: archive,
        tables.NEIGHBORHOOD_LINES: neighborhoods,
        tables.STATE_ZIP_LINES: zips,
    }
    for table, path in text_sources.items():
        if path:
            dfs_by_table[table] = raw_files.read_lines(spark, path)
    for table, path in {
        tables.CENSUS_INCOME: census_income,
        tables.CENSUS_AGE: census_age,
    }.items():
        if path:
            dfs_by_table[table] = raw_files.read_census_csv(
                spark, path, table, build_read_options(table)
            )
    if not dfs_by_table:
        raise ValueError("name at least one file to ingest")

    counts = [
        (table.name, tables.write_table(df, table.path(data_dir)).count())
        for table, df in dfs_by_table.items()
    ]
    counts += [
        (name, writer.count) for name, writer in reject_writers.items() if writer.count
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _ignore_rejects(rejects: DataFrame) -> None:
    """Discard malformed lines. Used by read-only commands."""
