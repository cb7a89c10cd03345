"""Jobs that run cross-field validation on requests and repair their ZIP codes.

Each job scans the requests once. ``is_valid`` is ``n/a`` when a field is missing or unparseable.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.city import LATITUDE_RANGE, LONGITUDE_RANGE, MISSING_TOKENS
from wardlight.functions.numbers import finite_or_null, parse_number
from wardlight.functions.state_plane import LambertProjection
from wardlight.functions.text import strip
from wardlight.functions.times import parse_time
from wardlight.operators.columns import column_name, unpivot_to_cells
from wardlight.operators.rules import INVALID, NOT_EVALUATED, VALID
from wardlight.sources.listings import load_state_zips
from wardlight.sources.scratch import freeze
from wardlight.sources.tables import PLANE_COLUMNS, REQUESTS

LATER_DATES = ("closed_date", "due_date", "resolution_action_updated_date")

# Child column -> parent column. Each child value should map to a single parent value.
PARENT_COLUMNS = MappingProxyType(
    {"agency_name": "agency", "complaint_descriptor": "complaint_type"}
)


def validate_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each request's closed, due and updated timestamps are strictly after its creation time."""
    requests = REQUESTS.read(spark, data_dir).withColumn(
        "created_at", parse_time(F.col("created_date"))
    )
    seconds_after = (parse_time(F.col("value")) - F.col("created_at")).cast("bigint")
    return (
        unpivot_to_cells(
            requests, LATER_DATES, keep=["unique_key", "created_date", "created_at"]
        )
        .select(
            "unique_key",
            column_name(LATER_DATES),
            "value",
            "created_date",
            seconds_after.alias("seconds_after"),
        )
        .withColumn("is_valid", _validity_label(F.col("seconds_after") > 0))
    )


def validate_street_in_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each request's address contains its street name, ignoring case and surrounding whitespace."""
    missing_tokens = [token.upper() for token in MISSING_TOKENS]
    address = F.col("address")
    street = F.col("street")
    contains_street = F.when(
        ~address.isin(missing_tokens) & ~street.isin(missing_tokens),
        address.contains(street),
    )
    return (
        REQUESTS.read(spark, data_dir)
        .withColumn("address", F.upper(strip(F.col("incident_address"))))
        .withColumn("street", F.upper(strip(F.col("street_name"))))
        .select(
            "unique_key",
            "incident_address",
            "street_name",
            _validity_label(contains_street).alias("is_valid"),
        )
    )


def validate_state_plane(
    spark: SparkSession,
    data_dir: str,
    *,
    plane: LambertProjection = LambertProjection()
) -> DataFrame:
    """Check that state-plane coordinates are within the state's bounds, and convert valid ones to degrees."""
    coordinates = {
        axis: finite_or_null(parse_number(F.col(name)))
        for axis, name in zip("xy", PLANE_COLUMNS)
    }
    latitude, longitude = plane.to_degrees(F.col("x"), F.col("y"))
    in_bounds = F.col("latitude").between(*LATITUDE_RANGE) & F.col("longitude").between(
        *LONGITUDE_RANGE
    )
    is_valid = F.when(
        F.col("x").isNotNull() & F.col("y").isNotNull(), in_bounds.eqNullSafe(True)
    )
    return (
        REQUESTS.read(spark, data_dir)
        .withColumns(coordinates)
        .withColumns({"latitude": latitude, "longitude": longitude})
        .select(
            "unique_key",
            *PLANE_COLUMNS,
            F.when(in_bounds, F.col("latitude")).alias("plane_latitude"),
            F.when(in_bounds, F.col("longitude")).alias("plane_longitude"),
            _validity_label(is_valid).alias("is_valid"),
        )
    )


def validate_category_nesting(
    spark: SparkSession, data_dir: str, *, parents: Mapping[str, str] = PARENT_COLUMNS
) -> DataFrame:
    """Check that each agency name maps to one agency, and each descriptor to one complaint type.

    Returns every child-parent pair with its count. The pair with the value's most frequent parent
    is valid; ties go to the parent that sorts first.
    """
    pair_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("value"),
            F.col(parent).alias("parent_value"),
        )
        for name, parent in parents.items()
    ]
    pairs = REQUESTS.read(spark, data_dir).select(F.inline(F.array(*pair_structs)))
    counts = freeze(pairs.groupBy(pairs.columns).agg(F.count("*").alias("requests")))
    both_present = ~F.col("value").isin(*MISSING_TOKENS) & ~F.col("parent_value").isin(
        *MISSING_TOKENS
    )
    most_frequent = F.min(F.struct(-F.col("requests"), "parent_value"))["parent_value"]
    top_parents = (
        counts.filter(both_present)
        .groupBy("column_name", "value")
        .agg(most_frequent.alias("usual_parent"))
    )
    is_top_parent = F.when(both_present, F.col("parent_value") == F.col("usual_parent"))
    # Checkpoint both sides so adaptive query execution can split partitions skewed by a value with many parents.
    return counts.join(
        freeze(top_parents), ["column_name", "value"], "left"
    ).withColumn("is_valid", _validity_label(is_top_parent))


def repair_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each request's ZIP code to five digits with no suffix, if it is in the state's ZIP list.

    ``outcome`` is ``kept`` or ``repaired``, or the reason ``zip_code`` is null: ``missing``,
    ``unreadable`` or ``unlisted``.
    """
    raw_zip = F.col("incident_zip")
    zip_number = F.col("number")
    zip_code = F.col("zip_code")
    digits = strip(F.substring_index(raw_zip, "-", 1))
    state_zips = (
        load_state_zips(spark, data_dir)
        .toDF("number")
        .withColumn("zip_code", F.lpad(zip_number.cast("string"), 5, "0"))
    )
    outcome = (
        F.when(raw_zip.isNull() | raw_zip.isin(*MISSING_TOKENS), "missing")
        .when(zip_number.isNull(), "unreadable")
        .when(zip_code.isNull(), "unlisted")
        .when(zip_code == raw_zip, "kept")
        .otherwise("repaired")
    )
    return (
        REQUESTS.read(spark, data_dir)
        .withColumn(
            "number", F.when(digits.rlike(r"\A\d{1,5}\z"), digits.try_cast("int"))
        )
        # ZIP codes have at most five digits, which bounds the broadcast size.
        .join(F.broadcast(state_zips), "number", "left")
        .select("unique_key", "incident_zip", "zip_code", outcome.alias("outcome"))
    )


def _validity_label(condition: Column) -> Column:
    return F.when(condition, VALID).when(~condition, INVALID).otherwise(NOT_EVALUATED)
