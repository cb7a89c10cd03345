"""Jobs that transform saved census API responses into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.places import ZIP_GEOID_PREFIX
from wardlight.operators import census
from wardlight.operators.ordering import rank_rows
from wardlight.sources.census_json import may_mention, parse_responses, with_outcome
from wardlight.sources.csv_files import store_csv
from wardlight.sources.scratch import freeze, resolve_output_folder
from wardlight.sources.tables import CENSUS_RESPONSES

# Census table IDs for population by sex and age and for household income, plus the income column key.
AGE_TABLE = "B01001"
INCOME_TABLE = "B19013"
MEDIAN_INCOME_KEY = "B19013001"

_COLUMN_JOIN_KEYS = ("table_id", "column_key")


def scan_census_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved API call succeeded or needs a retry, with its geography and estimate counts."""
    return with_outcome(_load_parsed_responses(spark, data_dir)).select(
        "response_id",
        "table_ids",
        "outcome",
        F.array_size(F.map_keys("data")).cast("bigint").alias("geographies"),
        census.count_estimates(F.col("data")).alias("estimates"),
    )


def census_flatten(
    spark: SparkSession, data_dir: str, *, margins: bool = True
) -> DataFrame:
    """Flatten the latest responses into one row per geography and measure, with optional margins of error."""
    return census.flatten(
        census.get_latest_estimates(_load_parsed_responses(spark, data_dir)),
        margins=margins,
    )


def census_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full label for each census column from its name and the names of its ancestors."""
    return census.build_column_labels(_load_parsed_responses(spark, data_dir))


def census_age_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table_id: str = AGE_TABLE,
    output: str | None = None,
) -> DataFrame:
    """Write a census table (sex by age by default) to CSV with one row per geography."""
    estimates = _load_table_estimates(spark, data_dir, table_id)
    responses = CENSUS_RESPONSES.read(spark, data_dir)
    return write_wide_table(
        estimates, responses, table_id, resolve_output_folder(spark, output)
    )


def write_wide_table(
    estimates: DataFrame, responses: DataFrame, table_id: str, folder: str
) -> DataFrame:
    """Pivot one census table's latest estimates, labelled from the responses, and write ``census_<table_id>``."""
    labels = census.find_table_labels(responses, [table_id])
    pivoted = census.pivot_estimates(
        estimates.filter(F.col("table_id") == table_id), labels
    )
    return store_csv(pivoted, f"{folder}/census_{table_id}")


def census_income_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each geography's median household income to CSV, ranked from lowest to highest."""
    return write_income_table(
        _load_table_estimates(spark, data_dir, INCOME_TABLE),
        resolve_output_folder(spark, output),
    )


def write_income_table(estimates: DataFrame, folder: str) -> DataFrame:
    """Rank the median incomes from the latest estimates and write them to ``census_income``."""
    income = F.try_element_at("estimate", F.lit(MEDIAN_INCOME_KEY))
    incomes = estimates.filter(F.col("table_id") == INCOME_TABLE).select(
        "geoid", "zip_loc_code", income.alias("median_household_income")
    )
    return store_csv(
        rank_rows(incomes, "median_household_income", "income_rank"),
        f"{folder}/census_income",
    )


def census_zip_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum residents by ZIP code and age band across both sexes."""
    zip_estimates = _load_table_estimates(spark, data_dir, AGE_TABLE).filter(
        F.length("zip_loc_code") == 5
    )
    labels = census.find_table_labels(
        CENSUS_RESPONSES.read(spark, data_dir), [AGE_TABLE]
    )
    # A table's labels come from a single response, which bounds the broadcast size.
    age_band_labels = labels.filter(F.col("short_name").isNotNull())
    return (
        census.flatten(zip_estimates)
        .join(F.broadcast(age_band_labels), "column_key")
        .groupBy(F.col("zip_loc_code").alias("zip_code"), "short_name")
        .agg(F.sum("amount").alias("residents"))
    )


def lookup_census_zip(
    spark: SparkSession, data_dir: str, *, zip_code: str = "00211"
) -> DataFrame:
    """Look up all the latest estimates for one ZIP code, with readable labels and margins of error."""
    geoid = ZIP_GEOID_PREFIX + zip_code
    estimates = freeze(
        census.get_latest_estimates(
            _load_parsed_responses(spark, data_dir, about=geoid)
        )
        .filter(F.col("geoid") == geoid)
        .selectExpr("table_id", "explode(estimate) AS (column_key, estimate)", "error")
        .selectExpr(
            *_COLUMN_JOIN_KEYS,
            "estimate",
            "try_element_at(error, column_key) AS margin_of_error",
        )
    )
    table_ids = [
        row.table_id for row in estimates.select("table_id").distinct().collect()
    ]
    labels = census.find_table_labels(CENSUS_RESPONSES.read(spark, data_dir), table_ids)
    labelled = estimates.join(labels, list(_COLUMN_JOIN_KEYS), "left")
    return labelled.select(
        *_COLUMN_JOIN_KEYS, "full_label", "estimate", "margin_of_error"
    )


def _load_parsed_responses(
    spark: SparkSession, data_dir: str, about: str | None = None
) -> DataFrame:
    responses = CENSUS_RESPONSES.read(spark, data_dir)
    return parse_responses(responses.filter(may_mention(about)) if about else responses)


def _load_table_estimates(
    spark: SparkSession, data_dir: str, table_id: str
) -> DataFrame:
    estimates = census.get_latest_estimates(
        _load_parsed_responses(spark, data_dir, about=table_id)
    )
    return estimates.filter(F.col("table_id") == table_id)
