"""Definitions and schemas of the Parquet tables in a data folder."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.functions.text import quote
from wardlight.sources.files import read_first_file_columns

# Columns of the request export, in source order.
REQUEST_COLUMNS = tuple("""
    unique_key created_date closed_date agency agency_name complaint_type complaint_descriptor
    location_type incident_zip incident_address street_name cross_street_1 cross_street_2
    intersection_street_1 intersection_street_2 address_type city landmark facility_type
    request_status due_date resolution_action_updated_date community_board borough
    x_coordinate_state_plane y_coordinate_state_plane park_facility_name park_borough school_name
    school_number school_region school_code school_phone_number school_address school_city
    school_state school_zip school_not_found school_citywide_complaint vehicle_type
    taxi_company_borough taxi_pick_up_location bridge_highway_name bridge_highway_direction
    road_ramp bridge_highway_segment garage_lot_name ferry_direction ferry_terminal_name latitude
    longitude location_point
    """.split())

# String columns of a tax lot.
LOT_FIELDS = (
    "borough",
    "address",
    "zip_code",
    "year_built",
    "x_coord",
    "y_coord",
    "units_res",
    "num_floors",
)

# State Plane coordinates of a request (easting and northing), in feet.
PLANE_COLUMNS = ("x_coordinate_state_plane", "y_coordinate_state_plane")

# Columns that look numeric but must remain strings to preserve leading zeros.
ZIP_COLUMNS = ("incident_zip", "school_zip", "zip_code")

# Census population counts are broken down by sex and age band, in years.
SEXES = ("male", "female")
AGE_BANDS = tuple("""
    0_4 5_9 10_14 15_17 18_19 20 21 22_24 25_29 30_34 35_39 40_44 45_49 50_54 55_59 60_61 62_64
    65_66 67_69 70_74 75_79 80_84 85_up
    """.split())
RESIDENT_COUNTS = (
    "total",
    *(f"{sex}_{band}" for sex in SEXES for band in ("total", *AGE_BANDS)),
)


def build_schema_ddl(columns: Iterable[str], data_type: str = "string") -> str:
    """Build a DDL schema string in which all columns have the same type."""
    return ", ".join(f"{quote(name)} {data_type}" for name in columns)


@dataclass(frozen=True)
class Table:
    """A table stored in a data folder as the file or folder ``<name>.parquet``."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns."""
        return StructType.fromDDL(self.schema).names

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema. Raises on missing columns, which Spark would fill with nulls."""
        df = spark.read.schema(self.schema).parquet(self.path(data_dir))
        if not read_first_file_columns(df).issuperset(df.columns):
            # A column absent from the footer may be a partition column or differ only in case.
            stored_cols = {
                name.lower() for name in spark.read.parquet(self.path(data_dir)).columns
            }
            if missing_cols := [name for name in df.columns if name not in stored_cols]:
                raise ValueError(
                    f"{self.path(data_dir)} lacks the columns {', '.join(missing_cols)}"
                )
        return df


_LINES_SCHEMA = "line_no bigint, line_text string"

REQUESTS = Table(
    "service_requests", f"unique_key bigint, {build_schema_ddl(REQUEST_COLUMNS[1:])}"
)
ARCHIVE_LINES = Table("archive_lines", _LINES_SCHEMA)
TAX_LOTS = Table(
    "tax_lots", f"lot_id bigint, source_file string, {build_schema_ddl(LOT_FIELDS)}"
)
NEIGHBORHOOD_LINES = Table("neighborhood_lines", _LINES_SCHEMA)
STATE_ZIP_LINES = Table("state_zip_lines", _LINES_SCHEMA)
CENSUS_RESPONSES = Table(
    "census_responses",
    "response_id bigint, fetched_at timestamp, table_ids string, body_text string",
)
CENSUS_INCOME = Table("census_income", "zip_loc_code string, median_income double")
CENSUS_AGE = Table(
    "census_age", f"zip_loc_code string, {build_schema_ddl(RESIDENT_COUNTS, 'bigint')}"
)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
