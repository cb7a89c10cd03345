"""Jobs that load the reference tables used to validate and enrich requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.column_stats import cast_to_inferred_types
from wardlight.sources.csv_files import read_stored_csv, write_csv
from wardlight.sources.listings import build_gazetteer, load_state_zips
from wardlight.sources.scratch import resolve_output_folder
from wardlight.sources.tables import (
    LOT_FIELDS,
    NEIGHBORHOOD_LINES,
    TAX_LOTS,
    ZIP_COLUMNS,
)


def load_zip_domain(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Extract the state's ZIP codes from its listing and write them one per line to ``zip_codes``."""
    zip_domain = load_state_zips(spark, data_dir)
    lines = zip_domain.select(F.lpad(F.col("zip_code").cast("string"), 5, "0"))
    lines.write.text(f"{resolve_output_folder(spark, output)}/zip_codes")
    return zip_domain


def load_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ragged neighborhood listing into a lookup table from place name to borough."""
    return build_gazetteer(NEIGHBORHOOD_LINES.read(spark, data_dir))


def load_building_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the tax lots as CSV partitioned by source file, and read them back as one table."""
    lots = TAX_LOTS.read(spark, data_dir)
    path = f"{resolve_output_folder(spark, output)}/tax_lots"
    write_csv(lots, path, split_by="source_file")
    return read_building_folders(spark, path)


def read_building_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read tax lots from the ``source_file=<name>`` CSV partitions. A header mismatch fails the read."""
    lots = read_stored_csv(spark, path, TAX_LOTS.schema, keep_empty=False)
    return lots.select("lot_id", "source_file", *LOT_FIELDS)


def load_typed_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tax lots and cast each column to the narrowest type that fits all its values."""
    return cast_to_inferred_types(TAX_LOTS.read(spark, data_dir), ZIP_COLUMNS)
