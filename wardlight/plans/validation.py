"""Jobs that validate request columns against a single built-in rule or user-defined rules.

The ``validate_*`` jobs return one row per validated cell. Values that the rule does not recognise
have a null ``semantic_type`` and ``is_valid``.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.city import BOROUGHS, PERIOD_END, PERIOD_START
from wardlight.operators import city_rules
from wardlight.operators.partitioning import repartition_small_input
from wardlight.operators.rules import (
    Rule,
    RuleSet,
    label_columns,
    with_validation_failures,
)
from wardlight.session import temporary_settings
from wardlight.sources.listings import load_state_zips
from wardlight.sources.scratch import resolve_output_folder
from wardlight.sources.tables import REQUESTS

_FAILURE_COLUMNS = ("failed_columns", "failures")

# Spark sorts each task's rows by partition column unless the writer limit exceeds the number of output partitions.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def validate_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the ZIP columns against the state's list of ZIP codes."""
    rule = city_rules.zip_rule(load_state_zips(spark, data_dir))
    return _validate(spark, data_dir, rule, ["incident_zip", "school_zip"])


def validate_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that school phone numbers have ten digits and one of the city's area codes."""
    return _validate(spark, data_dir, city_rules.phone_rule(), ["school_phone_number"])


def validate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that latitudes and longitudes lie within the state's bounds."""
    return _validate(
        spark, data_dir, city_rules.coordinate_rule(), ["latitude", "longitude"]
    )


def validate_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Check that the four date columns fall within the expected date range."""
    columns = [
        "created_date",
        "closed_date",
        "due_date",
        "resolution_action_updated_date",
    ]
    return _validate(spark, data_dir, city_rules.date_rule(start, end), columns)


def validate_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the three borough columns contain valid borough names."""
    columns = ["borough", "park_borough", "taxi_company_borough"]
    return _validate(spark, data_dir, city_rules.borough_rule(), columns)


def validate_school_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that school regions refer to a known region or district."""
    return _validate(
        spark, data_dir, city_rules.school_region_rule(), ["school_region"]
    )


def validate_school_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the format of school numbers and school codes."""
    columns = ["school_number", "school_code"]
    return _validate(spark, data_dir, city_rules.school_number_rule(), columns)


def validate_address_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check address and street columns for missing values and unexpected leading characters."""
    columns = [
        "incident_address",
        "street_name",
        "school_address",
        "bridge_highway_segment",
    ]
    return _validate(spark, data_dir, city_rules.address_rule(), columns)


def postal_and_board_rules(zip_domain: DataFrame) -> RuleSet:
    """Build custom rules for ZIP+4 codes and community boards like ``07 BRONX``, plus a catch-all."""

    def extract_zip5(text: Column) -> Column:
        return F.when(
            text.rlike(r"\A\d{5}-\d{4}\z"), F.substring(text, 1, 5).cast("int")
        )

    zip_plus4_rule = Rule(
        "zip_plus4",
        read=extract_zip5,
        domain=zip_domain,
        matches=[lambda cell: cell.value.isNotNull()],
        valid_if=[lambda cell: cell.listed],
    )
    board_rule = Rule(
        "board",
        matches=[lambda cell: cell.text.rlike(r"\A\d\d ")],
        valid_if=[
            lambda cell: F.substring(cell.text, 1, 2).between("01", "18"),
            lambda cell: F.substr(cell.text, F.lit(4)).isin(*BOROUGHS),
        ],
    )
    return RuleSet([zip_plus4_rule, board_rule, Rule("other")])


def custom_rule_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("incident_zip", "community_board"),
    rules: RuleSet | None = None,
) -> DataFrame:
    """Label cells using custom rules, defaulting to the ZIP+4 and community board rules."""
    rules = rules or postal_and_board_rules(load_state_zips(spark, data_dir))
    return label_columns(
        REQUESTS.read(spark, data_dir), columns, rules, keep=["unique_key"]
    )


def quarantine_invalid_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate dates, ZIP codes and coordinates, and split requests into accepted and quarantined rows.

    Both are written in one pass as partitions of ``checked``; read them with :func:`read_validated_requests`.
    Missing values pass validation. Returns the key and failure reasons of each quarantined row.
    """
    date_rules = RuleSet([city_rules.date_rule()])
    coordinate_rules = RuleSet([city_rules.coordinate_rule()])
    rules_by_column = {
        "created_date": date_rules,
        "closed_date": date_rules,
        "incident_zip": RuleSet(
            [city_rules.zip_rule(load_state_zips(spark, data_dir))]
        ),
        "latitude": coordinate_rules,
        "longitude": coordinate_rules,
    }
    validated = with_validation_failures(
        repartition_small_input(REQUESTS.read(spark, data_dir)), rules_by_column
    )
    outcome = F.when(F.col("failures") > 0, "quarantined").otherwise("accepted")
    output_dir = resolve_output_folder(spark, output)
    with temporary_settings(spark, _UNSORTED_WRITE_CONF):
        validated.withColumn("outcome", outcome).write.parquet(
            f"{output_dir}/checked", partitionBy="outcome"
        )
    return read_validated_requests(spark, output_dir).quarantined.select(
        "unique_key", *_FAILURE_COLUMNS
    )


class ValidatedRequests(NamedTuple):
    """The unchanged ``accepted`` requests and the ``quarantined`` requests with their failure reasons."""

    accepted: DataFrame
    quarantined: DataFrame


def read_validated_requests(spark: SparkSession, output_dir: str) -> ValidatedRequests:
    """Read the accepted and quarantined requests written by :func:`quarantine_invalid_requests`."""
    schema = f"{REQUESTS.schema}, failed_columns string, failures int, outcome string"
    df = spark.read.schema(schema).parquet(f"{output_dir}/checked")
    return ValidatedRequests(
        accepted=df.filter("outcome = 'accepted'").drop("outcome", *_FAILURE_COLUMNS),
        quarantined=df.filter("outcome = 'quarantined'").drop("outcome"),
    )


def _validate(
    spark: SparkSession, data_dir: str, rule: Rule, columns: Sequence[str]
) -> DataFrame:
    rules = RuleSet([rule], unmatched=(None, None))
    return label_columns(
        REQUESTS.read(spark, data_dir), columns, rules, keep=["unique_key"]
    )
